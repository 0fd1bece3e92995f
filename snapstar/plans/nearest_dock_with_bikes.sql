WITH a AS ({accepted_docks}),
p AS (
  SELECT e.batch_id, e.bike_point_id AS source_id, c.bike_point_id AS nearest_source_id, c.nb_bikes AS nearest_bikes,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(c.lat - e.lat) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - e.lon) / 2), 2)))) AS distance_m
  FROM a e LEFT JOIN a c ON c.batch_id = e.batch_id AND c.nb_bikes > 0 WHERE e.nb_bikes = 0
)
SELECT batch_id, source_id, nearest_source_id, distance_m, nearest_bikes FROM p
QUALIFY row_number() OVER (PARTITION BY batch_id, source_id ORDER BY round(distance_m, 6), nearest_source_id) = 1
