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
, n AS (SELECT day, domain_code, page_title FROM dr WHERE domain_code IS NOT NULL AND page_title IS NOT NULL),
sz AS (SELECT day, domain_code, COUNT(*) AS size FROM n GROUP BY ALL),
kept AS (SELECT a.day, a.domain_code, COUNT(*) AS kept FROM n a JOIN n b
         ON b.day = a.day - 1 AND a.domain_code = b.domain_code AND a.page_title = b.page_title GROUP BY ALL)
SELECT a.day, a.domain_code, COALESCE(k.kept, 0) AS kept,
       COALESCE(k.kept, 0) / (a.size + b.size - COALESCE(k.kept, 0)) AS jaccard
FROM sz a JOIN sz b ON b.day = a.day - 1 AND a.domain_code = b.domain_code
LEFT JOIN kept k ON k.day = a.day AND k.domain_code = a.domain_code
