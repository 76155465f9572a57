WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, slots AS (SELECT hour(hour) AS k, COUNT(DISTINCT hour) AS d FROM pv WHERE hour IS NOT NULL GROUP BY 1),
v AS (SELECT domain_code, hour(hour) AS k, CAST(SUM(count_views) AS BIGINT) AS views
      FROM clean WHERE domain_code IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
SELECT v.domain_code, CAST(v.k AS INTEGER) AS hour_of_day, v.views, v.views / slots.d AS avg_views
FROM v JOIN slots USING (k)
