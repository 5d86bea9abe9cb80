-- The report of a first run on the tables with all three logs merged in.
SELECT
    sessions.channel_name,
    sessions.event_date AS date,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM {{stream_session_upsert}} sessions
LEFT JOIN {{cost_corrections_merge}} USING (session_id)
LEFT JOIN {{rounded_credits of touchpoints_after_update}} USING (session_id)
GROUP BY sessions.channel_name, sessions.event_date
