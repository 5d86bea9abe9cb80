SELECT * FROM {{with_ratios of channel_report}}
