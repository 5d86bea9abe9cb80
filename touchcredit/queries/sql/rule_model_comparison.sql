WITH shares AS (
    SELECT
        channel_label,
        revenue,
        unnest(['first_touch', 'last_touch', 'linear', 'position']) AS model,
        unnest([
            (place = 1)::DOUBLE,
            (place = session_count)::DOUBLE,
            1 / session_count,
            CASE
                WHEN session_count <= 2 THEN 1 / session_count
                WHEN place IN (1, session_count) THEN 0.4
                ELSE 0.2 / (session_count - 2)
            END
        ]) AS part
    FROM {{touchpoints}}
)
SELECT
    model, channel_label, sum(part) AS credit, coalesce(sum(part * revenue), 0) AS credited_revenue
FROM shares
GROUP BY model, channel_label
