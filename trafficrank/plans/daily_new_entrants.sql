WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title)),
dt AS (
  SELECT CAST(hour AS DATE) AS day, domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views
  FROM clean WHERE hour IS NOT NULL GROUP BY ALL),
dr AS (
  SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY day, domain_code ORDER BY count_views DESC NULLS LAST) AS INTEGER) AS domain_rank
    FROM dt) WHERE domain_rank <= 25)
, n AS (SELECT * FROM dr WHERE domain_code IS NOT NULL AND page_title IS NOT NULL),
days AS (SELECT DISTINCT CAST(hour AS DATE) AS day FROM pv WHERE hour IS NOT NULL)
SELECT a.day, a.domain_code, a.page_title, a.count_views, a.domain_rank FROM n a
WHERE a.day - 1 IN (SELECT day FROM days)
  AND NOT EXISTS (SELECT 1 FROM n b WHERE b.day = a.day - 1 AND b.domain_code = a.domain_code AND b.page_title = a.page_title)
