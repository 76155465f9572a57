WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, totals AS (
  SELECT date_trunc('day', hour) AS period_start, domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views
  FROM clean WHERE hour IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY period_start, domain_code
                            ORDER BY count_views DESC NULLS LAST) AS INTEGER) AS dense_rank
  FROM totals)
SELECT period_start, domain_code, count_views, page_title, dense_rank FROM ranked WHERE dense_rank <= 25
