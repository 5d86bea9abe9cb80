WITH remaining AS (
    SELECT *
    FROM attribution_customer_journey
    ANTI JOIN (SELECT * FROM {{deciding_changes}} WHERE change_kind = 'delete') USING (conv_id)
), restated AS (
    SELECT
        channel_name,
        event_date AS date,
        coalesce(sum(cost), 0) AS cost,
        coalesce(sum(ihc), 0) AS ihc,
        coalesce(sum(ihc * revenue), 0) AS ihc_revenue
    FROM {{distinct_sessions}}
    LEFT JOIN {{cost_corrections_merge}} USING (session_id)
    LEFT JOIN remaining USING (session_id)
    LEFT JOIN {{conversion_changes_merge}} USING (conv_id)
    GROUP BY channel_name, event_date
)
SELECT r.*, f.cost AS old_cost, f.ihc AS old_ihc, f.ihc_revenue AS old_ihc_revenue
FROM restated r
JOIN {{channel_report}} f
    ON r.channel_name IS NOT DISTINCT FROM f.channel_name AND r.date IS NOT DISTINCT FROM f.date
