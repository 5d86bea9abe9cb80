-- Ages are counted from the journey's latest session, which scales all its weights alike.
WITH weights AS (
    SELECT
        *,
        pow(0.5, date_diff('second', moment, max(moment) OVER (PARTITION BY conv_id)) / 604800)
            AS weight
    FROM {{touchpoints}}
)
SELECT
    conv_id,
    session_id,
    weight / sum(weight) OVER (PARTITION BY conv_id) AS credit,
    credit * revenue AS credited_revenue
FROM weights
