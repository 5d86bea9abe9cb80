SELECT
    channel,
    real_date AS date,
    channel_group,
    is_paid,
    count(*) AS sessions,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc_revenue), 0) AS ihc_revenue
FROM {{session_earnings}}
WHERE real_date IS NOT NULL
GROUP BY channel, real_date, channel_group, is_paid
