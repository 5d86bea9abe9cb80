-- The standard channel report on the credits in $source.
SELECT
    channel_name,
    event_date AS date,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM {{costed_sessions}}
LEFT JOIN {{$source}} USING (session_id)
LEFT JOIN {{distinct_conversions}} USING (conv_id)
GROUP BY channel_name, event_date
