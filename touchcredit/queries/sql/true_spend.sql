SELECT
    channel_name,
    event_date AS date,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc_revenue), 0) AS ihc_revenue,
    coalesce(sum(cost * coalesce(credit_rows, 1)), 0) AS reported_cost
FROM {{session_earnings}}
GROUP BY channel_name, event_date
