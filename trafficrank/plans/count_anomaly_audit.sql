SELECT source_file,
  COUNT(*) FILTER (WHERE count_views IS NULL) AS null_counts,
  COUNT(*) FILTER (WHERE count_views < 0) AS negative_counts,
  COUNT(*) FILTER (WHERE count_views = 0) AS zero_counts,
  COUNT(*) FILTER (WHERE domain_code IS NULL) AS null_domains,
  COUNT(*) FILTER (WHERE page_title IS NULL) AS null_titles,
  MAX(count_views) AS max_count
FROM pageviews GROUP BY source_file
