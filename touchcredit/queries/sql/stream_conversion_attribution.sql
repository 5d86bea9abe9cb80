SELECT conv_id, session_id, ihc, channel_label, ihc * revenue AS ihc_revenue
FROM {{rounded_credits of scorable_touchpoints}}
