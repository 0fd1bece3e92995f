WITH a AS ({accepted_chargers}),
l AS (
  SELECT parent_station AS source_station_id, arg_max(station_name, batch_id) AS name,
         arg_max(lat::VARCHAR::DECIMAL(8,5), batch_id) AS lat, arg_max(lon::VARCHAR::DECIMAL(8,5), batch_id) AS lon,
         min(batch_id) AS first_batch_id
  FROM a GROUP BY 1
)
SELECT row_number() OVER (ORDER BY first_batch_id, source_station_id) AS id, source_station_id, name, lat, lon FROM l
