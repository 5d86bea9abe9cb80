SELECT conv_id, session_id, before.ihc AS old_ihc, after.ihc AS new_ihc
FROM {{ihc_credits}} before
FULL JOIN {{rounded_credits of touchpoints_after_feed}} after USING (conv_id, session_id)
WHERE before.ihc IS DISTINCT FROM after.ihc
