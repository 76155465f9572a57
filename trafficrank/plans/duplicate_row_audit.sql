SELECT source_file, COUNT(*) AS row_count,
  COUNT(*) - COUNT(DISTINCT (domain_code, page_title, count_views, total_response_size, source_file, landed_at)) AS repeated_rows,
  COUNT(*) - COUNT(DISTINCT (domain_code, page_title)) AS repeated_keys
FROM pageviews GROUP BY source_file
