-- Each conversion in $source once, with its real date and its moment.
SELECT DISTINCT
    *,
    CASE WHEN regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(conv_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
        THEN order_date + TRY_CAST(left(conv_time, 8) AS TIME) END AS order_moment
FROM {{$source}}
