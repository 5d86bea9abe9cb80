WITH credited AS (
    SELECT
        conv_id,
        TRUE AS is_credited,
        sum(ihc) FILTER (session_id IN (SELECT session_id FROM session_sources)) AS ihc
    FROM attribution_customer_journey
    GROUP BY conv_id
)
SELECT
    conv_date,
    CASE
        WHEN is_credited THEN 'credited'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN order_moment IS NULL THEN 'bad_moment'
        WHEN session_count IS NULL THEN 'no_sessions'
        WHEN session_count > 200 THEN 'too_long'
        ELSE 'unscored'
    END AS outcome,
    count(*) AS conversions,
    coalesce(sum(c.revenue), 0) AS revenue,
    coalesce(sum(ihc * c.revenue), 0) AS credited_revenue
FROM {{distinct_conversions}} c
LEFT JOIN credited USING (conv_id)
LEFT JOIN {{journey_sizes}} ON conversion_id = conv_id
GROUP BY ALL
