-- Each session once, with its cost or null.
SELECT *
FROM {{distinct_sessions}} LEFT JOIN (SELECT DISTINCT * FROM session_costs) USING (session_id)
