WITH s AS (
  SELECT 'bike_points' AS feed, unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:30:00+00', INTERVAL 30 MINUTE)) AS logical_time
  UNION ALL
  SELECT 'chargers', unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:30:00+00', INTERVAL 30 MINUTE))
  UNION ALL
  SELECT 'roads', unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 00:00:00+00', INTERVAL 1 DAY))
)
SELECT feed, logical_time FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM feed_arrivals a
  WHERE a.file_path IS NOT NULL AND split_part(a.file_path, '/', 1) = s.feed AND a.logical_time = s.logical_time
)
