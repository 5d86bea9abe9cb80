-- The report in $source with cost per order and return on ad spend.
SELECT
    *,
    CASE WHEN ihc > 0 THEN cost / ihc END AS cpo,
    CASE WHEN cost > 0 THEN ihc_revenue / cost END AS roas
FROM {{$source}}
