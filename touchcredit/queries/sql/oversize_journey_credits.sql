SELECT conv_id, session_id, ihc, session_count FROM {{rounded_credits of shortened_touchpoints}}
