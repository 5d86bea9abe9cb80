SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS calls,
    count(failure) AS failures,
    count(*) FILTER (status_code = 429) AS throttled,
    count(failure) / count(*) AS failure_rate,
    avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM {{judged_responses}}
GROUP BY hour_start
