SELECT session_id, cost, correction_id
FROM cost_corrections
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY issued_at DESC, correction_id DESC) = 1
UNION ALL BY NAME
SELECT DISTINCT * FROM session_costs ANTI JOIN cost_corrections USING (session_id)
