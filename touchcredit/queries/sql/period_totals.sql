WITH periods AS (
    SELECT
        *,
        unnest(['week', 'month', 'all']) AS grain,
        unnest([date_trunc('week', date), date_trunc('month', date), NULL])::DATE AS period_start
    FROM {{catalog_channel_report}}
)
SELECT
    grain,
    period_start,
    channel,
    sum(sessions)::BIGINT AS sessions,
    sum(cost) AS cost,
    sum(ihc) AS ihc,
    sum(ihc_revenue) AS ihc_revenue
FROM periods
GROUP BY grain, period_start, ROLLUP (channel)
