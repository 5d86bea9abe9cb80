-- Every subset of every journey's frequent labels, counted.
WITH RECURSIVE threshold AS (
    SELECT count(*) AS all_journeys, greatest(10, ceil(count(*) / 50)) AS needed
    FROM {{journey_sizes}}
), items AS (
    SELECT *
    FROM (SELECT DISTINCT conv_id, channel_label FROM {{touchpoints}})
    WHERE channel_label IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY channel_label) >= (SELECT needed FROM threshold)
), baskets AS (
    SELECT basket, count(*) AS copies
    FROM (SELECT list(channel_label ORDER BY channel_label) AS basket FROM items GROUP BY conv_id)
    GROUP BY basket
), subsets AS (
    SELECT []::VARCHAR[] AS channels, basket AS rest, copies FROM baskets
    UNION ALL
    SELECT list_append(channels, rest[pick]), rest[pick + 1:], copies
    FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS pick FROM subsets)
)
SELECT
    channels,
    sum(copies)::BIGINT AS journeys,
    sum(copies) / (SELECT all_journeys FROM threshold) AS support
FROM subsets
WHERE len(channels) > 0
GROUP BY channels
HAVING journeys >= (SELECT needed FROM threshold)
