SELECT
    channel,
    date,
    sum(cost) OVER recent AS cost_7d,
    sum(ihc) OVER recent AS ihc_7d,
    sum(ihc_revenue) OVER recent AS ihc_revenue_7d,
    CASE WHEN ihc_7d > 0 THEN cost_7d / ihc_7d END AS cpo_7d,
    CASE WHEN cost_7d > 0 THEN ihc_revenue_7d / cost_7d END AS roas_7d
FROM {{channel_calendar}}
WINDOW recent AS (PARTITION BY channel ORDER BY date ROWS 6 PRECEDING)
