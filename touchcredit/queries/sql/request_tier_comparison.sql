WITH packed AS (
    SELECT
        max_sessions, max(batch_id) AS batches, count(*) AS journeys, sum(session_count) AS sessions
    FROM {{packed_journeys}}
    GROUP BY max_sessions
)
SELECT
    max_sessions,
    coalesce(batches, 0) AS batches,
    coalesce(journeys, 0) AS packed_journeys,
    coalesce(sessions, 0)::BIGINT AS packed_sessions,
    (SELECT count(*) FROM {{journey_sizes}} WHERE session_count > tiers.max_sessions)
        AS dropped_journeys,
    (SELECT coalesce(sum(revenue), 0) FROM {{journey_sizes}} WHERE session_count > max_sessions)
        AS dropped_revenue
FROM (VALUES (200), (1000), (5000)) tiers (max_sessions) LEFT JOIN packed USING (max_sessions)
