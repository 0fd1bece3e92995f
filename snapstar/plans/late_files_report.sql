WITH f AS (
  SELECT file_path, split_part(file_path, '/', 1) AS feed, min(logical_time) AS logical_time,
         min(announced_at) AS first_announced_at
  FROM feed_arrivals WHERE file_path IS NOT NULL GROUP BY file_path
)
SELECT file_path, feed, logical_time, first_announced_at,
       floor(epoch_us(first_announced_at) / 1e6 - epoch_us(logical_time) / 1e6)::BIGINT AS lag_seconds
FROM f
WHERE (feed IN ('bike_points', 'chargers') AND first_announced_at > logical_time + INTERVAL 30 MINUTE)
   OR (feed = 'roads' AND first_announced_at > logical_time + INTERVAL 1 DAY)
