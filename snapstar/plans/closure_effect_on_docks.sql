WITH t AS (SELECT source_id, day, arrivals + departures AS traffic FROM ({dock_net_flow_daily})),
d AS (SELECT source_id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon FROM ({upsert_dock_dimension})),
r AS (SELECT CAST(strptime('20' || batch_id, '%Y%m%dT%H%M%S') AS DATE) AS day, closure, start_lat, start_lon FROM ({clean_roads})),
near AS (
  SELECT DISTINCT d.source_id, r.day FROM d JOIN r ON r.closure = 'Closed'
  AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(r.start_lat - d.lat) / 2), 2)
    + cos(radians(d.lat)) * cos(radians(r.start_lat)) * pow(sin(radians(r.start_lon - d.lon) / 2), 2)))) <= 150
)
SELECT t.source_id, count(near.day) AS affected_days, count(*) - count(near.day) AS other_days,
       avg(traffic) FILTER (near.day IS NOT NULL) AS affected_traffic, avg(traffic) FILTER (near.day IS NULL) AS other_traffic
FROM t LEFT JOIN near ON near.source_id = t.source_id AND near.day = t.day
WHERE t.day IN (SELECT day FROM r) GROUP BY t.source_id
