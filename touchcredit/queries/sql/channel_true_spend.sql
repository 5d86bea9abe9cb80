SELECT * FROM {{with_ratios of true_spend}}
