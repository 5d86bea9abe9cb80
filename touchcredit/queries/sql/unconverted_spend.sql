WITH last_orders AS (
    SELECT user_id, max(order_moment) AS last_order FROM {{distinct_conversions}} GROUP BY user_id
)
SELECT
    channel_label,
    CASE
        WHEN user_id IS NULL OR moment IS NULL THEN 'untraceable'
        WHEN last_order >= moment THEN 'before_order'
        WHEN last_order < moment THEN 'after_last_order'
        ELSE 'never_ordered'
    END AS stage,
    count(*) AS sessions,
    coalesce(sum(cost), 0) AS cost
FROM {{costed_sessions}} LEFT JOIN last_orders USING (user_id)
GROUP BY ALL
