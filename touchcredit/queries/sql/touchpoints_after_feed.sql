-- The scorable touchpoints once the feed has been merged into the sessions.
SELECT
    *,
    row_number() OVER (PARTITION BY conv_id ORDER BY stamp, session_id) AS place
FROM {{distinct_conversions}} JOIN {{parsed_sessions of stream_session_upsert}} USING (user_id)
WHERE moment <= order_moment
QUALIFY count(*) OVER (PARTITION BY conv_id) <= 200
