SELECT * FROM {{with_ratios of report_on_credits of ihc_credits}}
