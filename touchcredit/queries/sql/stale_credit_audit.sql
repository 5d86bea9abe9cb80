WITH credited AS (
    SELECT DISTINCT conv_id, session_id, TRUE AS is_credited
    FROM attribution_customer_journey
    WHERE session_id IS NOT NULL
)
SELECT
    conv_id,
    count(place) AS journey_sessions,
    count(is_credited) AS credited_sessions,
    count(*) FILTER (is_credited IS NULL) AS missing_sessions,
    count(*) FILTER (place IS NULL) AS extra_sessions
FROM credited FULL JOIN {{touchpoints}} USING (conv_id, session_id)
WHERE conv_id IN (SELECT conv_id FROM conversions)
    AND conv_id IN (SELECT conv_id FROM attribution_customer_journey)
GROUP BY conv_id
HAVING missing_sessions + extra_sessions > 0
