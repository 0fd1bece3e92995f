WITH r AS (
  SELECT DISTINCT disrupted_road_id, start_lat, start_lon FROM ({clean_roads})
  WHERE batch_id = '260310T000000' AND closure = 'Closed' AND start_lat IS NOT NULL AND start_lon IS NOT NULL
), p AS (
  SELECT d.source_id, r.disrupted_road_id,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(r.start_lat - d.lat::DOUBLE) / 2), 2)
           + cos(radians(d.lat::DOUBLE)) * cos(radians(r.start_lat)) * pow(sin(radians(r.start_lon - d.lon::DOUBLE) / 2), 2)))) AS distance_m
  FROM dock_registry d, r
)
SELECT source_id, disrupted_road_id, min(distance_m) AS distance_m FROM p WHERE distance_m <= 150 GROUP BY ALL
