WITH f AS ({segment_closures}), d AS ({upsert_disruption_dimension}),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:00:00+00', INTERVAL 1 HOUR)) AS hour)
SELECT hour, severity, count(DISTINCT disruption_id) AS n_disruptions, count(DISTINCT disrupted_road_id) AS n_segments,
       count(DISTINCT disrupted_road_id) FILTER (closure = 'Closed') AS n_closed
FROM h JOIN f ON f.start_date_time < hour + INTERVAL 1 HOUR AND f.end_date_time >= hour JOIN d ON d.source_id = f.disruption_id
GROUP BY hour, severity
