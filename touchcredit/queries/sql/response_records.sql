-- The objects in the value lists of the successful responses.
SELECT
    response_id,
    batch_id,
    sent_at,
    coalesce(item ->> '$.conv_id', item ->> '$.conversion_id') AS conv_id,
    item ->> '$.session_id' AS session_id,
    CASE WHEN json_type(item, '$.ihc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(item ->> '$.ihc' AS DOUBLE) END AS ihc
FROM (SELECT *, unnest(json_extract(reply, '$.value[*]')) AS item FROM {{judged_responses}})
WHERE json_type(item) = 'OBJECT'
