WITH c AS ({clean_chargers}),
k AS (
  SELECT batch_id, count(*) AS key_violations
  FROM (SELECT batch_id, connector_id FROM c GROUP BY ALL HAVING count(*) > 1) GROUP BY batch_id
), a AS (
  SELECT batch_id, count(*) AS ambiguous_stations FROM (
    SELECT batch_id, parent_station FROM (
      SELECT DISTINCT batch_id, parent_station, station_name, lat::VARCHAR::DECIMAL(8,5) AS lat, lon::VARCHAR::DECIMAL(8,5) AS lon FROM c
    ) GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY batch_id
), v AS (
  SELECT batch_id, count(*) AS n_rows,
         count(*) FILTER (WHERE connector_id IS NULL OR connector_id = '' OR station_name IS NULL OR station_name = ''
                          OR lat IS NULL OR lon IS NULL OR connector_type IS NULL OR connector_type = ''
                          OR parent_station IS NULL OR parent_station = '' OR power_kw IS NULL
                          OR status IS NULL OR status = '' OR updated_at IS NULL
                          OR batch_id IS NULL OR batch_id = '') AS null_violations,
         count(*) FILTER (WHERE length(rtrim(connector_id)) > 22 OR length(rtrim(station_name)) > 200
                          OR length(rtrim(connector_type)) > 30 OR length(rtrim(parent_station)) > 40
                          OR length(rtrim(status)) > 20) AS length_violations
  FROM c GROUP BY batch_id
)
SELECT v.batch_id, n_rows, null_violations, coalesce(key_violations, 0) AS key_violations, length_violations,
       coalesce(ambiguous_stations, 0) AS ambiguous_stations,
       null_violations = 0 AND coalesce(key_violations, 0) = 0 AND length_violations = 0
         AND coalesce(ambiguous_stations, 0) = 0 AS accepted
FROM v LEFT JOIN k USING (batch_id) LEFT JOIN a USING (batch_id)
