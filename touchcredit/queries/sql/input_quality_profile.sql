WITH sessions AS (
    SELECT s.* FROM session_sources JOIN {{distinct_sessions}} s USING (session_id)
), orders AS (
    SELECT c.* FROM conversions JOIN {{distinct_conversions}} c USING (conv_id)
), counts AS (
    SELECT
        'session_sources' AS table_name,
        count(*) AS total_rows,
        count(*) - count(DISTINCT session_id) AS repeated_row,
        count(*) - count(user_id) AS null_user,
        count(*) - count(moment) AS bad_moment,
        count(*) - count(channel_name) AS null_channel,
        count(*) FILTER (channel_label <> channel_name) AS padded_channel,
        count(*) - count(*) FILTER (
            holder_engagement IN (0, 1)
            AND closer_engagement IN (0, 1)
            AND impression_interaction IN (0, 1)
        ) AS bad_flag
    FROM sessions
    UNION ALL BY NAME
    SELECT
        'conversions' AS table_name,
        count(*) AS total_rows,
        count(*) - count(DISTINCT conv_id) AS repeated_row,
        count(*) - count(user_id) AS null_user,
        count(*) - count(order_moment) AS bad_moment,
        count(*) - count(revenue) AS null_amount,
        count(*) FILTER (revenue < 0) AS negative_amount
    FROM orders
    UNION ALL BY NAME
    SELECT
        'session_costs' AS table_name,
        count(*) AS total_rows,
        count(*) - count(DISTINCT session_id) AS repeated_row,
        count(*) - count(cost) AS null_amount,
        count(*) FILTER (cost < 0) AS negative_amount
    FROM session_costs
)
SELECT table_name, check_name, bad_rows, total_rows
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME check_name VALUE bad_rows
)
