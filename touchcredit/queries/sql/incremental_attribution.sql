SELECT *, FALSE AS is_new FROM {{stored_credits}}
UNION ALL
SELECT *, TRUE FROM {{ihc_credits}} ANTI JOIN {{stored_credits}} USING (conv_id)
