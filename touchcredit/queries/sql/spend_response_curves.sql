WITH fits AS (
    SELECT
        channel,
        count(*) AS days,
        days >= 3 AND count(DISTINCT round(cost, 9)) > 1 AS has_line,
        count(DISTINCT round(ihc_revenue, 9)) > 1 AS revenue_varies,
        regr_slope(ln(ihc_revenue), ln(cost)) AS slope,
        regr_intercept(ln(ihc_revenue), ln(cost)) AS height,
        regr_r2(ln(ihc_revenue), ln(cost)) AS explained
    FROM {{catalog_channel_report}}
    WHERE is_paid AND cost > 0 AND ihc_revenue > 0
    GROUP BY channel
)
SELECT
    channel,
    days,
    CASE WHEN has_line THEN slope END AS elasticity,
    CASE WHEN has_line THEN height END AS intercept,
    CASE WHEN has_line AND revenue_varies THEN explained END AS r_squared
FROM fits
