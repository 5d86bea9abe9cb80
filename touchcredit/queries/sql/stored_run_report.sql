SELECT * FROM {{with_ratios of report_at_restated_costs}}
