WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
pairs AS (SELECT DISTINCT domain_code, page_title FROM blocked_pages WHERE domain_code IS NOT NULL AND page_title IS NOT NULL)
SELECT p.domain_code, p.page_title, COUNT(v.hour IS NOT NULL OR v.domain_code IS NOT NULL) FILTER (WHERE v.domain_code IS NOT NULL) AS rows_removed,
       CAST(COALESCE(SUM(v.count_views), 0) AS BIGINT) AS views_removed, COUNT(DISTINCT v.hour) AS hours
FROM pairs p LEFT JOIN pv v ON v.domain_code = p.domain_code AND v.page_title = p.page_title
GROUP BY p.domain_code, p.page_title
