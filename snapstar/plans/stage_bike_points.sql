SELECT bike_point_id, common_name, lat::VARCHAR::DECIMAL(8,5) AS lat, lon::VARCHAR::DECIMAL(8,5) AS lon, nb_bikes, nb_docks, nb_e_bikes,
       nb_empty_docks, nb_standard_bikes, updated_at, batch_id
FROM ({clean_bike_points})
