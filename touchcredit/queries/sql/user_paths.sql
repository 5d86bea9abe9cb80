-- Each user's sessions up to their first order, or all of them if they never ordered.
WITH first_orders AS (
    SELECT user_id, min(order_moment) AS first_order FROM {{distinct_conversions}} GROUP BY user_id
)
SELECT *, first_order IS NOT NULL AS converted
FROM {{distinct_sessions}} LEFT JOIN first_orders USING (user_id)
WHERE user_id IS NOT NULL AND moment <= coalesce(first_order, moment)
