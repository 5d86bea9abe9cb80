WITH counting AS (
    SELECT last(response_id ORDER BY sent_at, response_id) AS response_id
    FROM {{judged_responses}}
    WHERE failure IS NULL
    GROUP BY batch_id
)
SELECT
    channel_name,
    event_date AS date,
    count(*) AS credit_rows,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM counting
JOIN {{response_records}} USING (response_id)
JOIN {{distinct_sessions}} USING (session_id)
LEFT JOIN {{distinct_conversions}} USING (conv_id)
GROUP BY channel_name, event_date
