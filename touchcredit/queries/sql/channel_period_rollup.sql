SELECT * FROM {{with_ratios of period_totals}}
