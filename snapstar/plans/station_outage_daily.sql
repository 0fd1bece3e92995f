WITH f AS (
  SELECT * FROM ({accepted_chargers})
  QUALIFY row_number() OVER (PARTITION BY parent_station, connector_id, updated_at ORDER BY batch_id) = 1
), s AS (
  SELECT parent_station, status, updated_at AS t0,
         coalesce(lead(updated_at) OVER (PARTITION BY parent_station, connector_id ORDER BY updated_at), TIMESTAMPTZ '2026-03-16 00:00:00+00') AS t1
  FROM f
), d AS (
  SELECT parent_station, unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 00:00:00+00', INTERVAL 1 DAY)) AS day, min(updated_at) AS known_from
  FROM f GROUP BY parent_station
), k AS (
  SELECT parent_station, day, greatest(day, known_from) AS t0, day + INTERVAL 1 DAY AS t1 FROM d WHERE day + INTERVAL 1 DAY > known_from
), cuts AS (
  SELECT parent_station, day, t0 AS t FROM k UNION SELECT parent_station, day, t1 FROM k
  UNION SELECT parent_station, day, s.t0 FROM k JOIN s USING (parent_station) WHERE s.t0 > k.t0 AND s.t0 < k.t1
), parts AS (
  SELECT parent_station, day, t, lead(t) OVER (PARTITION BY parent_station, day ORDER BY t) AS u FROM cuts
)
SELECT parent_station, CAST(day AS DATE) AS day, sum(epoch_us(u) - epoch_us(t)) / 3600000000.0 AS known_hours,
       sum(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.parent_station = p.parent_station AND s.status IN ('Available', 'Charging') AND s.t0 <= p.t AND s.t1 > p.t)
                THEN 0 ELSE epoch_us(u) - epoch_us(t) END) / 3600000000.0 AS outage_hours
FROM parts p WHERE u IS NOT NULL GROUP BY ALL
