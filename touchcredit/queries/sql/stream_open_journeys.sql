SELECT
    user_id,
    count(*) AS sessions,
    min(moment) AS first_at,
    first(channel_label ORDER BY stamp, session_id) AS first_label,
    max(moment) AS last_at,
    last(channel_label ORDER BY stamp, session_id) AS last_label,
    count(*) > 200 AS over_limit
FROM {{distinct_sessions}}
WHERE user_id IS NOT NULL AND moment IS NOT NULL
GROUP BY user_id
