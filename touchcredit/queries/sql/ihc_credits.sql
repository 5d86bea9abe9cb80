SELECT conv_id, session_id, ihc FROM {{rounded_credits of scorable_touchpoints}}
