WITH lags AS (
    SELECT
        channel_label,
        (order_date - real_date)::INT AS lag_days,
        sum(ihc) AS ihc,
        coalesce(sum(ihc * revenue), 0) AS ihc_revenue
    FROM attribution_customer_journey
    JOIN {{distinct_sessions}} USING (session_id)
    JOIN {{distinct_conversions}} USING (conv_id)
    WHERE ihc IS NOT NULL AND order_date IS NOT NULL AND real_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN sum(ihc) OVER channel > 0
        THEN sum(ihc) OVER (channel ORDER BY lag_days) / sum(ihc) OVER channel
    END AS cumulative_share
FROM lags
WINDOW channel AS (PARTITION BY channel_label)
