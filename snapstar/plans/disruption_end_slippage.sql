WITH e AS (
  SELECT disruption_id, batch_id, max(end_date_time) AS e FROM ({clean_roads})
  WHERE disruption_id IS NOT NULL AND end_date_time IS NOT NULL GROUP BY ALL
), p AS (SELECT *, lag(e) OVER (PARTITION BY disruption_id ORDER BY batch_id) AS before FROM e)
SELECT disruption_id, arg_min(e, batch_id) AS first_end, arg_max(e, batch_id) AS last_end,
       count(*) FILTER (e > before) AS n_later, count(*) FILTER (e < before) AS n_earlier,
       (epoch_us(arg_max(e, batch_id)) - epoch_us(arg_min(e, batch_id))) / 3600000000.0 AS slip_hours,
       strptime('20' || max(batch_id) || '+00', '%Y%m%dT%H%M%S%z') > arg_min(e, batch_id) AS outlasted
FROM p GROUP BY disruption_id
