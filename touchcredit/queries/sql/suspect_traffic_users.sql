WITH bursts AS (
    SELECT
        user_id,
        cost,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch(moment) RANGE 86399 PRECEDING
        ) AS burst
    FROM {{costed_sessions}}
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
)
SELECT
    user_id,
    max(burst) AS peak_sessions,
    count(*) AS sessions,
    coalesce(sum(cost), 0) AS cost,
    (SELECT count(DISTINCT conv_id) FROM conversions c WHERE c.user_id = bursts.user_id)
        AS conversions
FROM bursts
GROUP BY user_id
HAVING peak_sessions >= 10
