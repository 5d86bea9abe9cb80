-- Each session in $source once, with its real date, its moment and its channel label.
SELECT DISTINCT
    *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(event_date AS DATE) END AS real_date,
    CASE WHEN regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
        THEN real_date + TRY_CAST(left(event_time, 8) AS TIME) END AS moment,
    event_date || ' ' || event_time AS stamp,
    regexp_replace(channel_name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS channel_label
FROM {{$source}}
