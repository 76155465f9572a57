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
SELECT domain_code, count_views, page_title, domain_rank FROM dr
WHERE day = DATE '2024-03-09'
  AND NOT EXISTS (SELECT 1 FROM report_files WHERE path = 'format=csv/year=2024/month=03/day=09/_SUCCESS')
  AND (SELECT COUNT(DISTINCT hour) FROM pv WHERE CAST(hour AS DATE) = DATE '2024-03-09') = 24
