SELECT conv_id AS conversion_id, count(*) AS session_count, count(*) <= 200 AS kept, revenue
FROM {{touchpoints}}
GROUP BY conv_id, revenue
