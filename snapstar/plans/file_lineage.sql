SELECT arrival_id,
       split_part(file_path, '/', 1) AS feed,
       substr(regexp_extract(file_path, '(\d{8}T\d{6})\.[^./]+$', 1), 3) AS batch_id,
       CAST(regexp_extract(file_path, '^[^/]*/[^/]*/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS folder_date,
       regexp_replace(regexp_replace(file_path, '^([^/]*)/raw/', '\1/staging/'), '\.json$', '.csv') AS staging_path,
       strftime(logical_time AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS logical_stamp,
       coalesce(strftime(logical_time AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S')
                = regexp_extract(file_path, '(\d{8}T\d{6})\.[^./]+$', 1), false) AS stamp_matches
FROM feed_arrivals WHERE file_path IS NOT NULL
