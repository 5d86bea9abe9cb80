WITH steps AS (
    SELECT *, coalesce(channel_label, '') AS step
    FROM {{scorable_touchpoints}}
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY conv_id ORDER BY place)
), paths AS (
    SELECT conv_id, revenue, session_count, string_agg(step, ' > ' ORDER BY place) AS path
    FROM steps
    GROUP BY conv_id, revenue, session_count
)
SELECT
    path,
    (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank,
    count(*) AS conversions,
    coalesce(sum(revenue), 0) AS revenue,
    avg(session_count) AS mean_sessions
FROM paths
GROUP BY path
QUALIFY path_rank <= 100
