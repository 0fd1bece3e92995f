SELECT closure, directions, disruption_id, rtrim(disrupted_road_id) AS disrupted_road_id, start_date_time, end_date_time, batch_id AS last_batch_id
FROM ({accepted_roads})
QUALIFY row_number() OVER (PARTITION BY closure, directions, disruption_id, rtrim(disrupted_road_id) ORDER BY batch_id DESC) = 1
