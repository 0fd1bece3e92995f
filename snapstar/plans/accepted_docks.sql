SELECT c.* FROM ({clean_bike_points}) c JOIN ({validate_dock_batches}) v USING (batch_id) WHERE v.accepted
