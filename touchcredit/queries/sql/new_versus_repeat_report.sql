WITH orders AS (
    SELECT
        *,
        CASE
            WHEN user_id IS NULL OR order_moment IS NULL THEN 'unknown'
            WHEN row_number() OVER (
                PARTITION BY user_id ORDER BY order_moment NULLS LAST, conv_id
            ) = 1 THEN 'new'
            ELSE 'repeat'
        END AS buyer_kind
    FROM {{distinct_conversions}}
)
SELECT
    channel_label,
    conv_date,
    buyer_kind,
    coalesce(sum(ihc), 0) AS ihc,
    coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM attribution_customer_journey
JOIN {{distinct_sessions}} USING (session_id)
JOIN orders USING (conv_id)
GROUP BY channel_label, conv_date, buyer_kind
