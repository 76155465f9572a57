WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, t AS (SELECT domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views FROM clean
        WHERE hour = TIMESTAMP '2024-03-02 05:00:00' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY domain_code ORDER BY count_views DESC NULLS LAST) AS INTEGER) AS domain_rank FROM t)
SELECT domain_code, count_views, page_title, domain_rank FROM r WHERE domain_rank <= 25
