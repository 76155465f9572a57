WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, done AS (SELECT make_timestamp(CAST(regexp_extract(path, 'year=([0-9]{4})', 1) AS INT), CAST(regexp_extract(path, 'month=([0-9]{2})', 1) AS INT),
                                 CAST(regexp_extract(path, 'day=([0-9]{2})', 1) AS INT), CAST(regexp_extract(path, 'hour=([0-9]{2})', 1) AS INT), 0, 0) AS hour
           FROM report_files WHERE regexp_matches(path, '^format=csv/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2}/_SUCCESS$')),
t AS (SELECT hour AS period_start, domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views FROM clean
      WHERE hour >= TIMESTAMP '2024-03-03 00:00:00' AND hour < TIMESTAMP '2024-03-08 00:00:00'
        AND hour NOT IN (SELECT hour FROM done) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY period_start, domain_code ORDER BY count_views DESC NULLS LAST) AS INTEGER) AS domain_rank FROM t)
SELECT period_start, domain_code, count_views, page_title, domain_rank FROM r WHERE domain_rank <= 25
