WITH raw_fields AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",\r\n]*),') AS raw
    FROM session_feed
), fields AS (
    SELECT
        line_id,
        len(raw) = 8 AND array_to_string(raw, '') = raw_line || ',' AS is_record,
        [
            nullif(CASE WHEN r[1] = '"' THEN replace(r[2:-3], '""', '"') ELSE r[:-2] END, '')
            FOR r IN raw
        ] AS f
    FROM raw_fields
), judged AS (
    SELECT
        line_id,
        CASE
            WHEN is_record IS NOT TRUE THEN 'malformed'
            WHEN f[1] = 'session_id' THEN 'header'
            WHEN f[1] IS NULL THEN 'no_id'
            WHEN len([flag FOR flag IN f[6:8] IF flag IN ('0', '1')]) < 3 THEN 'bad_flag'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN f END AS accepted
    FROM fields
)
SELECT
    line_id,
    reject_reason,
    accepted[1] AS session_id,
    accepted[2] AS user_id,
    accepted[3] AS event_date,
    accepted[4] AS event_time,
    accepted[5] AS channel_name,
    accepted[6]::INT AS holder_engagement,
    accepted[7]::INT AS closer_engagement,
    accepted[8]::INT AS impression_interaction
FROM judged
