WITH a AS ({accepted_chargers}), f AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY parent_station, connector_id, updated_at ORDER BY batch_id) = 1
), kw AS (SELECT connector_id, arg_max(power_kw, batch_id) AS kw FROM a GROUP BY 1),
s AS (
  SELECT parent_station, connector_id, status, updated_at AS t0,
         coalesce(lead(updated_at) OVER (PARTITION BY parent_station, connector_id ORDER BY updated_at), TIMESTAMPTZ '2026-03-16 00:00:00+00') AS t1
  FROM f
), c AS (SELECT s.*, kw.kw FROM s JOIN kw USING (connector_id) WHERE status = 'Charging' AND t0 < t1),
days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 00:00:00+00', INTERVAL 1 DAY)) AS day),
moments AS (
  SELECT DISTINCT parent_station, day, greatest(t0, day) AS t FROM c JOIN days ON t0 < day + INTERVAL 1 DAY AND t1 > day
), sums AS (
  SELECT m.parent_station, m.day, m.t, count(*) AS n, sum(c.kw) AS kw
  FROM moments m JOIN c ON c.parent_station = m.parent_station AND c.t0 <= m.t AND c.t1 > m.t GROUP BY ALL
)
SELECT parent_station, CAST(day AS DATE) AS day, max(n) AS peak_connectors, CAST(max(kw) AS BIGINT) AS peak_kw,
       arg_min(t, (-kw, t)) AS peak_kw_at
FROM sums GROUP BY parent_station, day
