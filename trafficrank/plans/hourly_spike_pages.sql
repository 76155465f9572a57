WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, ht AS (SELECT hour, domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views FROM clean
         WHERE hour IS NOT NULL AND domain_code IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL),
p AS (SELECT a.hour, a.domain_code, a.page_title, a.count_views,
             COALESCE((SELECT SUM(b.count_views) FROM ht b WHERE b.domain_code = a.domain_code AND b.page_title = a.page_title
                       AND b.hour >= a.hour - INTERVAL 24 HOUR AND b.hour < a.hour), 0) / 24.0 AS prev_avg
      FROM ht a WHERE a.hour >= TIMESTAMP '2024-03-02 00:00:00' AND a.count_views >= 1000)
SELECT hour AS period_start, domain_code, page_title, count_views, prev_avg FROM p WHERE count_views >= 10 * prev_avg
