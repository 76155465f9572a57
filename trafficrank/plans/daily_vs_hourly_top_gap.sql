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
, ht AS (SELECT hour, domain_code, page_title, SUM(count_views) AS count_views FROM clean
         WHERE hour IS NOT NULL AND domain_code IS NOT NULL GROUP BY ALL),
hr AS (SELECT CAST(hour AS DATE) AS day, domain_code, page_title,
              rank() OVER (PARTITION BY hour, domain_code ORDER BY count_views DESC NULLS LAST) AS hrk FROM ht),
best AS (SELECT day, domain_code, page_title, CAST(MIN(hrk) AS INTEGER) AS best_hourly_rank FROM hr
         WHERE page_title IS NOT NULL GROUP BY ALL)
SELECT dr.day, dr.domain_code, dr.page_title, dr.count_views, dr.domain_rank, best.best_hourly_rank
FROM dr JOIN best USING (day, domain_code, page_title) WHERE best.best_hourly_rank > 25
