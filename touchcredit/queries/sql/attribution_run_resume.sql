SELECT conv_id, session_id, ihc, batch_id
FROM {{ihc_credits}} JOIN {{batch_assignment}} ON conversion_id = conv_id
