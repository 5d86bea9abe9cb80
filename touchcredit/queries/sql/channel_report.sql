SELECT * FROM {{report_on_credits of stored_credits}}
