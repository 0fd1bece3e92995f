WITH f AS (
  SELECT * FROM ({accepted_docks}) QUALIFY row_number() OVER (PARTITION BY bike_point_id, updated_at ORDER BY batch_id) = 1
), i AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:30:00+00', INTERVAL 30 MINUTE)) AS state_at)
SELECT bike_point_id AS source_id, state_at, nb_standard_bikes, nb_e_bikes, nb_empty_docks, nb_docks,
       (epoch_us(state_at) - epoch_us(updated_at)) / 60000000.0 AS age_minutes
FROM i JOIN f ON f.updated_at <= state_at
QUALIFY row_number() OVER (PARTITION BY bike_point_id, state_at ORDER BY updated_at DESC) = 1
