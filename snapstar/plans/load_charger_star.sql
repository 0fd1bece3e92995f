WITH a AS ({accepted_chargers}),
s AS ({upsert_station_dimension}),
c AS ({upsert_connector_dimension}),
f AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY parent_station, connector_id, updated_at ORDER BY batch_id) = 1
)
SELECT s.id AS charging_station_id, c.id AS connector_id, f.updated_at, f.status
FROM f JOIN s ON s.source_station_id = f.parent_station JOIN c ON c.source_id = f.connector_id
