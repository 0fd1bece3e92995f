WITH f AS (
  SELECT * FROM ({accepted_chargers})
  QUALIFY row_number() OVER (PARTITION BY parent_station, connector_id, updated_at ORDER BY batch_id) = 1
), s AS (
  SELECT parent_station, connector_id, status,
         greatest(updated_at, TIMESTAMPTZ '2026-03-02 00:00:00+00') AS t0,
         least(coalesce(lead(updated_at) OVER (PARTITION BY parent_station, connector_id ORDER BY updated_at),
                        TIMESTAMPTZ '2026-03-16 00:00:00+00'), TIMESTAMPTZ '2026-03-16 00:00:00+00') AS t1
  FROM f
)
SELECT parent_station, connector_id, status, sum(greatest(epoch_us(t1) - epoch_us(t0), 0)) / 3600000000.0 AS hours
FROM s GROUP BY ALL HAVING sum(greatest(epoch_us(t1) - epoch_us(t0), 0)) > 0
