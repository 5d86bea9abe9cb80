SELECT
    batch_id,
    count(*) AS attempts,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    last(status_code ORDER BY sent_at, response_id) AS last_status_code,
    last(failure ORDER BY sent_at, response_id) AS last_outcome
FROM {{judged_responses}}
GROUP BY batch_id
HAVING bool_and(failure IS NOT NULL)
