SELECT
    batch_id,
    count(*) AS conversions,
    sum(session_count)::BIGINT AS sessions,
    coalesce(sum(revenue), 0) AS revenue,
    sum(session_count) / 200 AS fill
FROM {{packed_journeys}}
WHERE max_sessions = 200
GROUP BY batch_id
