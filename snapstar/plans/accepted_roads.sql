SELECT c.* FROM ({clean_roads}) c JOIN ({validate_road_batches}) v USING (batch_id) WHERE v.accepted
