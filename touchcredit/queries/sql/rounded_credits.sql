-- The three-phase credit of the touchpoints in $source, in units of 0.0001 by largest remainder.
WITH floored AS (
    SELECT
        *,
        10000 * numerator // denominator AS units,
        10000 * numerator % denominator AS remainder
    FROM {{phase_fractions of $source}}
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY conv_id ORDER BY remainder DESC, session_id) AS turn,
        10000 - sum(units) OVER (PARTITION BY conv_id) AS left_over
    FROM floored
)
SELECT *, (units + (turn <= left_over)::INT)::DOUBLE / 10000 AS ihc FROM ranked
