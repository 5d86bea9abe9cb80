SELECT conv_id, user_id, conv_date, conv_time, revenue, change_id
FROM {{deciding_changes}}
WHERE change_kind <> 'delete'
UNION ALL BY NAME
SELECT DISTINCT * FROM conversions ANTI JOIN {{deciding_changes}} USING (conv_id)
