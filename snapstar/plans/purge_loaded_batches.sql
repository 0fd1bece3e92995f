SELECT 'bike_points' AS feed, batch_id, n_rows FROM ({validate_dock_batches}) WHERE NOT accepted
UNION ALL SELECT 'chargers', batch_id, n_rows FROM ({validate_charger_batches}) WHERE NOT accepted
UNION ALL SELECT 'roads', batch_id, n_rows FROM ({validate_road_batches}) WHERE NOT accepted
