SELECT
    conv_id,
    session_id,
    count(*) AS row_count,
    conv_id IS NULL OR session_id IS NULL AS null_key,
    count(*) - count(ihc) AS null_ihc_rows,
    count(DISTINCT ihc) AS distinct_values
FROM attribution_customer_journey
GROUP BY conv_id, session_id
HAVING row_count > 1 OR null_key OR null_ihc_rows > 0
