WITH chosen AS (
    SELECT
        conv_id,
        session_id,
        channel_label,
        date_diff('second', moment, order_moment) AS seconds_before
    FROM {{touchpoints}}
    QUALIFY row_number() OVER (
        PARTITION BY conv_id
        ORDER BY lower(channel_label) IS NOT DISTINCT FROM 'typed address', place DESC
    ) = 1
)
SELECT * FROM (SELECT DISTINCT conv_id FROM conversions) LEFT JOIN chosen USING (conv_id)
