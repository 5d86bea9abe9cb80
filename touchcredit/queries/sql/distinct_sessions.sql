SELECT * FROM {{parsed_sessions of stored_sessions}}
