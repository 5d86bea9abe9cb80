-- The credits table after a run for January 2025: the stored credits stay only if it yields none.
WITH fresh AS (
    SELECT conv_id, session_id, ihc
    FROM {{rounded_credits of scorable_touchpoints}}
    WHERE conv_date BETWEEN '2025-01-01' AND '2025-01-31'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM {{stored_credits}} WHERE NOT EXISTS (SELECT 1 FROM fresh)
