WITH fed AS (
    SELECT lines.* EXCLUDE (reject_reason)
    FROM {{session_feed_ingest}} lines JOIN session_feed USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT DISTINCT * FROM session_sources ANTI JOIN fed USING (session_id)
UNION ALL BY NAME
SELECT * FROM fed
