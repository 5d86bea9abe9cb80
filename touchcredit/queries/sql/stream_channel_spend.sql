SELECT
    channel_label,
    event_date AS date,
    count(*) AS sessions,
    count(cost) AS billed_sessions,
    coalesce(sum(cost), 0) AS cost
FROM {{costed_sessions}}
GROUP BY channel_label, event_date
