WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
SELECT CAST(hour AS DATE) AS day, domain_code, CAST(SUM(count_views) AS BIGINT) AS views, COUNT(*) AS row_count,
       COUNT(DISTINCT page_title) AS distinct_pages, CAST(COUNT(DISTINCT hour) AS INTEGER) AS hours
FROM clean WHERE hour IS NOT NULL GROUP BY ALL
