WITH claimed AS (
    SELECT session_id, conv_id, place
    FROM {{touchpoints}}
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY order_moment, conv_id) = 1
)
SELECT
    session_id,
    conv_id,
    row_number() OVER (PARTITION BY conv_id ORDER BY place) AS touch_number,
    count(*) OVER (PARTITION BY conv_id) AS session_count,
    cost
FROM claimed JOIN {{costed_sessions}} USING (session_id)
