SELECT street_name, closure, directions, rtrim(disrupted_road_id) AS disrupted_segment_id, disruption_id,
       start_lat::VARCHAR::DECIMAL(8,5) AS start_lat, start_lon::VARCHAR::DECIMAL(8,5) AS start_lon,
       end_lat::VARCHAR::DECIMAL(8,5) AS end_lat, end_lon::VARCHAR::DECIMAL(8,5) AS end_lon,
       severity, category, sub_category AS subcategory, start_date_time, end_date_time, batch_id
FROM ({clean_roads})
