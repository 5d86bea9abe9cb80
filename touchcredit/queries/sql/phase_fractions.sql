-- The three-phase model on the touchpoints in $source, as exact fractions over one denominator.
WITH strengths AS (
    SELECT
        *,
        CASE WHEN impression_interaction = 1 THEN 1 ELSE 2 END AS strength,
        CASE WHEN holder_engagement = 1 THEN strength ELSE 0 END AS holder,
        CASE WHEN closer_engagement = 1 THEN strength ELSE 0 END AS closer
    FROM {{$source}}
), totals AS (
    SELECT
        *,
        (place = min(place) OVER journey)::INT AS is_first,
        (place = max(place) OVER journey)::INT AS is_last,
        sum(holder) OVER journey AS holders,
        sum(closer) OVER journey AS closers
    FROM strengths
    WINDOW journey AS (PARTITION BY conv_id)
)
SELECT
    *,
    is_first * greatest(holders, 1) * greatest(closers, 1) AS initializer_part,
    holder * greatest(closers, 1) AS holder_part,
    CASE WHEN closers > 0 THEN closer ELSE is_last END * greatest(holders, 1) AS closer_part,
    initializer_part + holder_part + closer_part AS numerator,
    CASE WHEN holders > 0 THEN 3 ELSE 2 END * greatest(holders, 1) * greatest(closers, 1)
        AS denominator
FROM totals
