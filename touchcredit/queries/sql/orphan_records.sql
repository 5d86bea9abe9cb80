WITH orphans AS (
    SELECT 'cost_without_session' AS issue, session_id AS missing_id, cost AS amount
    FROM (SELECT DISTINCT * FROM session_costs) ANTI JOIN session_sources USING (session_id)
    UNION ALL
    SELECT 'credit_without_session', session_id, ihc
    FROM attribution_customer_journey ANTI JOIN session_sources USING (session_id)
    UNION ALL
    SELECT 'credit_without_conversion', conv_id, ihc
    FROM attribution_customer_journey ANTI JOIN conversions USING (conv_id)
)
SELECT issue, missing_id, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY issue, missing_id
