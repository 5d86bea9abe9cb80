-- The scorable touchpoints once the feed and the order changes have been merged in.
SELECT
    *,
    row_number() OVER (PARTITION BY conv_id ORDER BY stamp, session_id) AS place
FROM {{parsed_conversions of conversion_changes_merge}}
JOIN {{parsed_sessions of stream_session_upsert}} USING (user_id)
WHERE moment <= order_moment
QUALIFY count(*) OVER (PARTITION BY conv_id) <= 200
