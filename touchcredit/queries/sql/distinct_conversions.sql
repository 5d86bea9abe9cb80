SELECT * FROM {{parsed_conversions of stored_conversions}}
