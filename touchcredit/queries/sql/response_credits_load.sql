SELECT conv_id, session_id, ihc FROM {{response_records}}
