-- The catalog report with a row for every channel on every day from its first date to its last.
WITH span AS (
    SELECT DISTINCT channel, min(date) OVER () AS first_date, max(date) OVER () AS last_date
    FROM {{catalog_channel_report}}
), days AS (
    SELECT channel, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM span
)
SELECT
    channel,
    date,
    coalesce(cost, 0) AS cost,
    coalesce(ihc, 0) AS ihc,
    coalesce(ihc_revenue, 0) AS ihc_revenue
FROM days LEFT JOIN {{catalog_channel_report}} USING (channel, date)
