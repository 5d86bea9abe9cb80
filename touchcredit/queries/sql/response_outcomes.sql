WITH counts AS (
    SELECT response_id, count(*) AS records, count(DISTINCT conv_id) AS ids
    FROM {{response_records}}
    GROUP BY response_id
)
SELECT
    response_id,
    batch_id,
    coalesce(failure, CASE WHEN records IS NULL THEN 'empty' ELSE 'scored' END) AS outcome,
    coalesce(records, 0) AS credit_rows,
    coalesce(ids, 0) AS conversions
FROM {{judged_responses}} LEFT JOIN counts USING (response_id)
