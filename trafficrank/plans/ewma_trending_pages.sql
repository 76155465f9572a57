WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, ht AS (SELECT domain_code, page_title, hour, COALESCE(SUM(count_views), 0) AS v FROM clean
         WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
           AND hour >= TIMESTAMP '2024-03-01 00:00:00' AND hour <= TIMESTAMP '2024-03-14 23:00:00' GROUP BY ALL),
s AS (SELECT domain_code, page_title,
             SUM(0.3 * pow(0.7, date_diff('hour', hour, TIMESTAMP '2024-03-14 23:00:00')) * v ORDER BY hour) AS score FROM ht GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY domain_code ORDER BY score DESC, page_title ASC) AS INTEGER) AS trend_rank FROM s)
SELECT domain_code, page_title, score, trend_rank FROM r WHERE trend_rank <= 25
