SELECT
    lookback_days,
    channel_label,
    count(*) AS touchpoints,
    sum(numerator / denominator) AS ihc,
    coalesce(sum(numerator / denominator * revenue), 0) AS ihc_revenue
FROM {{phase_fractions of lookback_touchpoints}}
GROUP BY lookback_days, channel_label
