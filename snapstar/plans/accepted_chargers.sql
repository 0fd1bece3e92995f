SELECT c.* FROM ({clean_chargers}) c JOIN ({validate_charger_batches}) v USING (batch_id) WHERE v.accepted
