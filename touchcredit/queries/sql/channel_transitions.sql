WITH steps AS (
    SELECT
        'channel:' || coalesce(channel_label, '') AS state,
        row_number() OVER path = 1 AS is_first,
        coalesce(lead(state) OVER path, CASE WHEN converted THEN 'conversion' ELSE 'lost' END)
            AS next_state
    FROM {{user_paths}}
    WINDOW path AS (PARTITION BY user_id ORDER BY stamp, session_id)
), moves AS (
    SELECT state AS from_state, next_state AS to_state FROM steps
    UNION ALL
    SELECT 'start', state FROM steps WHERE is_first
)
SELECT
    from_state,
    to_state,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM moves
GROUP BY from_state, to_state
