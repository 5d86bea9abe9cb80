WITH orders AS (
    SELECT conv_id, user_id AS buyer, order_moment, coalesce(person_id, user_id) AS person_id
    FROM {{distinct_conversions}} LEFT JOIN {{identity_stitching}} USING (user_id)
    WHERE user_id IS NOT NULL AND order_moment IS NOT NULL
), sessions AS (
    SELECT * EXCLUDE (person_id), coalesce(person_id, user_id) AS visitor
    FROM {{distinct_sessions}} LEFT JOIN {{identity_stitching}} USING (user_id)
)
SELECT
    conv_id,
    person_id,
    count(*) FILTER (user_id = buyer) AS own_sessions,
    count(session_id) AS stitched_sessions,
    first(channel_label ORDER BY stamp, session_id) FILTER (user_id = buyer) AS own_first_label,
    first(channel_label ORDER BY stamp, session_id) AS stitched_first_label
FROM orders LEFT JOIN sessions ON visitor = person_id AND moment <= order_moment
GROUP BY conv_id, person_id
