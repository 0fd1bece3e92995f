WITH a AS ({accepted_roads}),
l AS (
  SELECT rtrim(disrupted_road_id) AS source_id,
         arg_max(start_lat::VARCHAR::DECIMAL(8,5), batch_id) AS start_lat, arg_max(start_lon::VARCHAR::DECIMAL(8,5), batch_id) AS start_lon,
         arg_max(end_lat::VARCHAR::DECIMAL(8,5), batch_id) AS end_lat, arg_max(end_lon::VARCHAR::DECIMAL(8,5), batch_id) AS end_lon,
         arg_max(street_name, batch_id) AS street_name, min(batch_id) AS first_batch_id
  FROM a GROUP BY 1
)
SELECT row_number() OVER (ORDER BY first_batch_id, source_id) AS id, source_id, start_lat, start_lon, end_lat, end_lon,
       street_name
FROM l
