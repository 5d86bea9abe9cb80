SELECT conv_id, session_id, ihc FROM attribution_customer_journey
