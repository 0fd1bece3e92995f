SELECT connector_id, station_name, lat::VARCHAR::DECIMAL(8,5) AS lat, lon::VARCHAR::DECIMAL(8,5) AS lon, connector_type, parent_station,
       power_kw, status, updated_at, batch_id
FROM ({clean_chargers})
