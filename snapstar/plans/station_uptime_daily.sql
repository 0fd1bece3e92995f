WITH p AS (
  SELECT parent_station, batch_id, bool_or(coalesce(status = 'Available', false)) AS up
  FROM ({accepted_chargers}) GROUP BY ALL
)
SELECT parent_station, CAST(strptime('20' || batch_id, '%Y%m%dT%H%M%S') AS DATE) AS day, count(*) AS n_polls,
       count(*) FILTER (WHERE up) AS n_available_polls, count(*) FILTER (WHERE up) / count(*) AS uptime
FROM p GROUP BY ALL
