SELECT
    batch_id,
    (row_number() OVER (PARTITION BY batch_id ORDER BY conversion_id, timestamp, session_id))::INT
        AS record_number,
    journeys.*
FROM {{customer_journeys}} journeys JOIN {{batch_assignment}} USING (conversion_id)
