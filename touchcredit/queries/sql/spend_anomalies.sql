WITH rounded AS (
    SELECT channel, date, cost::DECIMAL(30, 3) AS exact_cost FROM {{channel_calendar}}
), judged AS (
    SELECT
        *,
        list_sort(list(exact_cost) OVER (
            PARTITION BY channel ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        )) AS earlier,
        (earlier[14] + earlier[15]) * 0.5 AS usual
    FROM rounded
)
SELECT
    channel,
    date,
    exact_cost::DOUBLE AS cost,
    usual::DOUBLE AS usual_cost,
    CASE WHEN exact_cost > usual THEN 'high' ELSE 'low' END AS direction
FROM judged
WHERE len(earlier) = 28 AND usual > 0 AND (exact_cost > 3 * usual OR 3 * exact_cost < usual)
