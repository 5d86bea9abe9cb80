SELECT * FROM {{touchpoints}} WHERE session_count <= 200
