SELECT
    channel_label,
    count(*) AS touchpoints,
    sum(initializer_part / denominator) AS initializer_ihc,
    sum(holder_part / denominator) AS holder_ihc,
    sum(closer_part / denominator) AS closer_ihc
FROM {{phase_fractions of touchpoints}}
GROUP BY channel_label
