WITH deciding AS (
    SELECT *
    FROM {{response_records}}
    WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY conv_id ORDER BY sent_at DESC, response_id DESC) = 1
)
SELECT conv_id, session_id, max(ihc) AS ihc, response_id FROM deciding GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM attribution_customer_journey ANTI JOIN deciding USING (conv_id)
