SELECT * FROM {{with_ratios of updated_report}}
