-- The change that decides each changed conversion.
SELECT *
FROM conversion_changes
WHERE change_kind IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY changed_at DESC, change_id DESC) = 1
