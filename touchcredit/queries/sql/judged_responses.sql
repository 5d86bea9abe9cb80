-- Each response with the reason it failed, or with its body as JSON if it succeeded.
SELECT
    *,
    CASE
        WHEN status_code IS NULL THEN 'no_reply'
        WHEN status_code <> 200 THEN 'bad_status'
        WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
    END AS failure,
    CASE WHEN failure IS NULL THEN TRY_CAST(body AS JSON) END AS reply
FROM scoring_responses
