WITH roles AS (
    SELECT DISTINCT conv_id, revenue, channel_label, place = session_count AS closes
    FROM {{touchpoints}}
)
SELECT
    channel_label,
    count(*) FILTER (closes) AS closed,
    count(*) FILTER (NOT closes) AS assisted,
    coalesce(sum(revenue) FILTER (closes), 0) AS closed_revenue,
    coalesce(sum(revenue) FILTER (NOT closes), 0) AS assisted_revenue,
    assisted / nullif(closed, 0) AS assist_ratio
FROM roles
GROUP BY channel_label
