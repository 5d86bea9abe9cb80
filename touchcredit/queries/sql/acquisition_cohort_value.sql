WITH users AS (
    SELECT
        user_id,
        min(moment) AS acquired,
        first(channel_label ORDER BY stamp, session_id) AS channel_label,
        sum(cost) AS cost
    FROM {{costed_sessions}}
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY user_id
), buyers AS (
    SELECT
        user_id,
        count(*) AS orders,
        sum(revenue) FILTER (order_moment <= acquired + INTERVAL 7 DAY) AS revenue_7d,
        sum(revenue) FILTER (order_moment <= acquired + INTERVAL 30 DAY) AS revenue_30d,
        sum(revenue) AS revenue_all
    FROM users JOIN {{distinct_conversions}} USING (user_id)
    WHERE order_moment >= acquired
    GROUP BY user_id
)
SELECT
    strftime(acquired, '%Y-%m') AS cohort_month,
    channel_label,
    count(*) AS users,
    coalesce(sum(cost), 0) AS cost,
    count(orders) AS buyers,
    coalesce(sum(revenue_7d), 0) AS revenue_7d,
    coalesce(sum(revenue_30d), 0) AS revenue_30d,
    coalesce(sum(revenue_all), 0) AS revenue_all
FROM users LEFT JOIN buyers USING (user_id)
GROUP BY ALL
