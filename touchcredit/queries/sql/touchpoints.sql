-- Every conversion with every session of its journey, numbered in journey order.
SELECT
    *,
    row_number() OVER (PARTITION BY conv_id ORDER BY stamp, session_id) AS place,
    count(*) OVER (PARTITION BY conv_id) AS session_count
FROM {{distinct_conversions}} JOIN {{distinct_sessions}} USING (user_id)
WHERE moment <= order_moment
