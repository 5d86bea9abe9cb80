SELECT conv_id, session_id, numerator / denominator AS ihc FROM {{phase_fractions of touchpoints}}
