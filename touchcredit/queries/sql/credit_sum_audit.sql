SELECT conv_id, round(sum(ihc), 6) AS ihc_sum, count(*) AS credit_rows
FROM attribution_customer_journey
GROUP BY conv_id
HAVING ihc_sum < 0.99 OR ihc_sum > 1.01
