WITH f AS (
  SELECT file_path, count(*) AS n_announcements FROM feed_arrivals WHERE file_path IS NOT NULL GROUP BY file_path
), el AS (
  SELECT snapshot_path, count(DISTINCT entity_pos) AS n FROM (
    SELECT snapshot_path, entity_pos FROM dock_polls
    UNION ALL SELECT snapshot_path, entity_pos FROM connector_polls
    UNION ALL SELECT snapshot_path, entity_pos FROM road_polls
  ) GROUP BY 1
), staged AS (
  SELECT DISTINCT 'bike_points' AS feed, batch_id FROM ({clean_bike_points})
  UNION ALL SELECT DISTINCT 'chargers', batch_id FROM ({clean_chargers})
  UNION ALL SELECT DISTINCT 'roads', batch_id FROM ({clean_roads})
), t AS (
  SELECT f.file_path, split_part(f.file_path, '/', 1) AS feed,
         substr(regexp_extract(f.file_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
         f.n_announcements, coalesce(el.n, 0) AS n_elements
  FROM f LEFT JOIN el ON el.snapshot_path = f.file_path
)
SELECT file_path, t.feed, n_announcements, n_elements,
       CASE WHEN t.feed NOT IN ('bike_points', 'chargers', 'roads') THEN 'unknown_feed'
            WHEN n_elements = 0 THEN 'empty'
            WHEN s.batch_id IS NULL THEN 'rejected'
            ELSE 'staged' END AS outcome
FROM t LEFT JOIN staged s ON s.feed = t.feed AND s.batch_id = t.batch_id
