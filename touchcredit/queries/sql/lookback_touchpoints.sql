-- Each journey cut to 1, 7 and 30 days, every cut under a conversion id of its own.
SELECT * REPLACE (lookback_days || ':' || conv_id AS conv_id)
FROM (SELECT *, unnest([1, 7, 30]) AS lookback_days FROM {{touchpoints}})
WHERE date_diff('second', moment, order_moment) <= lookback_days * 86400
