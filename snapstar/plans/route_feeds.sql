SELECT dataset_uri, split_part(replace(dataset_uri, 'store://transit-lake/', ''), '/', 1) AS feed,
       coalesce(list_sort(list(DISTINCT file_path) FILTER (WHERE file_path IS NOT NULL)), []) AS paths,
       count(*) AS n_announcements, count(*) FILTER (WHERE file_path IS NULL) AS n_without_path
FROM feed_arrivals GROUP BY dataset_uri
