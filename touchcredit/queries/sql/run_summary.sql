SELECT
    (SELECT count(*) FROM {{distinct_conversions}}) AS conversions,
    (SELECT count(*) FROM {{touchpoints}}) AS touchpoints,
    (SELECT count(*) FROM {{journey_sizes}}) AS journeys,
    (SELECT count(*) FROM {{journey_sizes}} WHERE NOT kept) AS dropped_journeys,
    (SELECT count(DISTINCT batch_id) FROM {{batch_assignment}}) AS batches,
    (SELECT count(*) FROM {{ihc_credits}}) AS credit_rows,
    (SELECT count(*) FROM {{distinct_conversions}} ANTI JOIN {{ihc_credits}} USING (conv_id))
        AS unscored_conversions,
    (SELECT count(*) FROM (SELECT DISTINCT channel_name, event_date FROM session_sources))
        AS report_rows
