SELECT * FROM (
WITH c AS (
  SELECT x.* FROM ({clean_bike_points}) x JOIN ({validate_dock_batches}) v USING (batch_id) WHERE NOT v.accepted
), j AS (
  SELECT *, (bike_point_id, updated_at) AS fact,
         NOT coalesce(common_name <> '' AND bike_point_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND nb_bikes IS NOT NULL AND nb_docks IS NOT NULL AND nb_e_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL AND updated_at IS NOT NULL, false)
         OR coalesce(length(rtrim(common_name)) > 100, false)
         OR count(*) OVER (PARTITION BY batch_id, bike_point_id) > 1 AS faulty
  FROM c
), n AS (
  SELECT batch_id, count(*) AS n FROM (SELECT fact, min(batch_id) AS batch_id FROM j WHERE NOT faulty GROUP BY fact)
  WHERE fact NOT IN (SELECT (bike_point_id, updated_at) FROM ({accepted_docks})) GROUP BY batch_id
)
SELECT 'bike_points' AS feed, batch_id, count(*) AS n_rows, count(*) FILTER (faulty) AS n_faulty, coalesce(any_value(n), 0) AS n_new_facts
FROM j LEFT JOIN n USING (batch_id) GROUP BY batch_id
)
UNION ALL
SELECT * FROM (
WITH c AS (
  SELECT x.* FROM ({clean_chargers}) x JOIN ({validate_charger_batches}) v USING (batch_id) WHERE NOT v.accepted
), m AS (
  SELECT batch_id, parent_station FROM (SELECT DISTINCT batch_id, parent_station, station_name, round(lat, 5), round(lon, 5) FROM c) GROUP BY ALL HAVING count(*) > 1
), j AS (
  SELECT *, (parent_station, connector_id, updated_at) AS fact,
         NOT coalesce(connector_id <> '' AND station_name <> '' AND connector_type <> '' AND parent_station <> '' AND status <> '' AND lat IS NOT NULL AND lon IS NOT NULL AND power_kw IS NOT NULL AND updated_at IS NOT NULL, false)
         OR coalesce(length(rtrim(connector_id)) > 22 OR length(rtrim(station_name)) > 200 OR length(rtrim(connector_type)) > 30 OR length(rtrim(parent_station)) > 40 OR length(rtrim(status)) > 20, false)
         OR count(*) OVER (PARTITION BY batch_id, connector_id) > 1
         OR EXISTS (SELECT 1 FROM m WHERE m.batch_id = c.batch_id AND m.parent_station IS NOT DISTINCT FROM c.parent_station) AS faulty
  FROM c
), n AS (
  SELECT batch_id, count(*) AS n FROM (SELECT fact, min(batch_id) AS batch_id FROM j WHERE NOT faulty GROUP BY fact)
  WHERE fact NOT IN (SELECT (parent_station, connector_id, updated_at) FROM ({accepted_chargers})) GROUP BY batch_id
)
SELECT 'chargers' AS feed, batch_id, count(*) AS n_rows, count(*) FILTER (faulty) AS n_faulty, coalesce(any_value(n), 0) AS n_new_facts
FROM j LEFT JOIN n USING (batch_id) GROUP BY batch_id
)
UNION ALL
SELECT * FROM (
WITH c AS (
  SELECT x.* FROM ({clean_roads}) x JOIN ({validate_road_batches}) v USING (batch_id) WHERE NOT v.accepted
), m AS (
  SELECT batch_id, disruption_id FROM (SELECT DISTINCT batch_id, disruption_id, category, sub_category, severity FROM c) GROUP BY ALL HAVING count(*) > 1
), j AS (
  SELECT *, (closure, directions, disruption_id, rtrim(disrupted_road_id)) AS fact,
         NOT coalesce(street_name <> '' AND closure <> '' AND directions <> '' AND disrupted_road_id <> '' AND severity <> '' AND category <> '' AND sub_category <> '' AND disruption_id IS NOT NULL AND start_lat IS NOT NULL AND start_lon IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL AND start_date_time IS NOT NULL AND end_date_time IS NOT NULL, false)
         OR coalesce(length(rtrim(street_name)) > 50 OR length(rtrim(closure)) > 20 OR length(rtrim(directions)) > 30 OR length(rtrim(disrupted_road_id)) > 17 OR length(rtrim(severity)) > 20 OR length(rtrim(category)) > 20 OR length(rtrim(sub_category)) > 30, false)
         OR count(*) OVER (PARTITION BY batch_id, disrupted_road_id) > 1
         OR EXISTS (SELECT 1 FROM m WHERE m.batch_id = c.batch_id AND m.disruption_id IS NOT DISTINCT FROM c.disruption_id) AS faulty
  FROM c
), n AS (
  SELECT batch_id, count(*) AS n FROM (SELECT fact, min(batch_id) AS batch_id FROM j WHERE NOT faulty GROUP BY fact)
  WHERE fact NOT IN (SELECT (closure, directions, disruption_id, rtrim(disrupted_road_id)) FROM ({accepted_roads})) GROUP BY batch_id
)
SELECT 'roads' AS feed, batch_id, count(*) AS n_rows, count(*) FILTER (faulty) AS n_faulty, coalesce(any_value(n), 0) AS n_new_facts
FROM j LEFT JOIN n USING (batch_id) GROUP BY batch_id
)
