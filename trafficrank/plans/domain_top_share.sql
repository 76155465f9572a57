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
, t AS (SELECT day, domain_code, CAST(SUM(count_views) AS BIGINT) AS total_views FROM dt
        WHERE domain_code IS NOT NULL GROUP BY ALL),
tp AS (SELECT day, domain_code, CAST(SUM(count_views) AS BIGINT) AS top_views FROM dr
       WHERE domain_code IS NOT NULL GROUP BY ALL)
SELECT t.day, t.domain_code, total_views, top_views,
       CASE WHEN total_views = 0 THEN NULL ELSE top_views / total_views END AS top_share
FROM t LEFT JOIN tp USING (day, domain_code) WHERE total_views IS NOT NULL
