SELECT
    channel_label,
    event_date AS date,
    sum(credit) AS ihc,
    coalesce(sum(credit * revenue), 0) AS ihc_revenue,
    coalesce(sum(credit) FILTER (session_count > 200), 0) AS long_ihc,
    coalesce(sum(credit * revenue) FILTER (session_count > 200), 0) AS long_ihc_revenue
FROM (SELECT *, numerator / denominator AS credit FROM {{phase_fractions of touchpoints}})
GROUP BY channel_label, event_date
