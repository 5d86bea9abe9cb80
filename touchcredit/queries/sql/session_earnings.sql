-- Each session once, with its cost, its catalog entry and the sums of its stored credits.
WITH earned AS (
    SELECT session_id, count(*) AS credit_rows, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
    FROM attribution_customer_journey LEFT JOIN {{distinct_conversions}} USING (conv_id)
    GROUP BY session_id
), entries AS (
    SELECT
        lower(trim(channel_name)) AS spelling, channel_name AS proper_name, channel_group, is_paid
    FROM channel_catalog
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY channel_name) = 1
)
SELECT *, coalesce(proper_name, 'unmapped') AS channel
FROM {{costed_sessions}}
LEFT JOIN earned USING (session_id)
LEFT JOIN entries ON spelling = lower(channel_label)
