SELECT *
FROM {{touchpoints}}
WHERE session_count > 200 AND (place = 1 OR place > session_count - 199)
