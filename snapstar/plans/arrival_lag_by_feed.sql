WITH f AS (
  SELECT file_path, min(dataset_uri) AS dataset_uri, min(logical_time) AS logical_time,
         min(announced_at) AS first_at, count(*) AS n
  FROM feed_arrivals WHERE file_path IS NOT NULL GROUP BY file_path
)
SELECT split_part(replace(dataset_uri, 'store://transit-lake/', ''), '/', 1) AS feed,
       count(*) AS n_files,
       count(*) FILTER (WHERE epoch_us(first_at) - epoch_us(logical_time) > 3600000000) AS n_late,
       max(floor((epoch_us(first_at) - epoch_us(logical_time)) / 1e6))::BIGINT AS max_lag_seconds,
       count(*) FILTER (WHERE n > 1) AS n_repeated
FROM f GROUP BY 1
