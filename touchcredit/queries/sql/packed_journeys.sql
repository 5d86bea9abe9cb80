-- Next-fit packing under three session limits: each batch is the longest run of journeys that fits.
WITH RECURSIVE queue AS (
    SELECT
        *,
        row_number() OVER longest_first AS turn,
        sum(session_count) OVER longest_first AS sessions_so_far
    FROM (SELECT *, unnest([200, 1000, 5000]) AS max_sessions FROM {{journey_sizes}})
    WHERE session_count <= max_sessions
    WINDOW longest_first AS (PARTITION BY max_sessions ORDER BY session_count DESC, conversion_id)
), reach AS (
    SELECT
        max_sessions,
        turn,
        sessions_so_far - session_count + max_sessions AS full_at,
        list(sessions_so_far) OVER (
            PARTITION BY max_sessions ORDER BY turn ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
        ) AS ahead
    FROM queue
), jumps AS MATERIALIZED (
    SELECT max_sessions, turn, turn + len([n FOR n IN ahead IF n <= full_at]) AS next_turn
    FROM reach
), openers AS (
    SELECT *, 1::BIGINT AS batch_id FROM jumps WHERE turn = 1
    UNION ALL
    SELECT jumps.*, batch_id + 1
    FROM openers
    JOIN jumps ON jumps.max_sessions = openers.max_sessions AND jumps.turn = openers.next_turn
), members AS (
    SELECT max_sessions, batch_id, unnest(range(turn, next_turn)) AS turn FROM openers
)
SELECT max_sessions, conversion_id, session_count, revenue, batch_id
FROM queue JOIN members USING (max_sessions, turn)
