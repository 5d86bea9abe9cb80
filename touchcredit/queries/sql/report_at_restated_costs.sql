-- The report on a run's own credits once the cost corrections have been merged in.
SELECT
    channel_name,
    event_date AS date,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM {{distinct_sessions}}
LEFT JOIN {{cost_corrections_merge}} USING (session_id)
LEFT JOIN {{ihc_credits}} USING (session_id)
LEFT JOIN {{distinct_conversions}} USING (conv_id)
GROUP BY channel_name, event_date
