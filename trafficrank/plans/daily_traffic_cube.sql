WITH clean AS (
  SELECT CAST(strptime(regexp_extract(source_file, 'pageviews-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day, domain_code, page_title, count_views,
         string_split(domain_code, '.') AS labels
  FROM pageviews pv
  WHERE domain_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title)),
parts AS (
  SELECT day, labels[1] AS language, array_to_string(list_filter(labels[2:], lambda x: x <> 'm'), '.') AS project,
         CASE WHEN list_contains(labels[2:], 'm') THEN 'mobile' ELSE 'desktop' END AS access, domain_code, page_title, count_views
  FROM clean)
SELECT day, language, project, access, CAST(COALESCE(SUM(count_views), 0) AS BIGINT) AS views,
       COUNT(DISTINCT CASE WHEN page_title IS NOT NULL THEN (domain_code, page_title) END) AS pages
FROM parts
GROUP BY GROUPING SETS ((day), (day, language), (day, project), (day, access), (day, language, project), (day, language, access),
                        (day, project, access), (day, language, project, access))
