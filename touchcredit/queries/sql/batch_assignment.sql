SELECT
    conversion_id,
    session_count,
    batch_id,
    count(*) OVER (PARTITION BY batch_id) AS batch_conversions,
    (sum(session_count) OVER (PARTITION BY batch_id))::BIGINT AS batch_sessions
FROM {{packed_journeys}}
WHERE max_sessions = 200
