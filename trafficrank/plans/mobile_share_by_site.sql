WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, m AS (SELECT *, COALESCE(list_position(string_split(domain_code, '.')[2:], 'm'), 0) AS pos,
               string_split(domain_code, '.') AS labels FROM clean
        WHERE domain_code IS NOT NULL AND hour IS NOT NULL),
s AS (SELECT CAST(hour AS DATE) AS day,
             CASE WHEN pos > 0 THEN array_to_string(list_concat(labels[1:pos], labels[pos + 2:]), '.')
                  ELSE domain_code END AS site,
             pos > 0 AS mobile, count_views FROM m),
g AS (SELECT day, site, CAST(COALESCE(SUM(count_views) FILTER (WHERE NOT mobile), 0) AS BIGINT) AS desktop_views,
             CAST(COALESCE(SUM(count_views) FILTER (WHERE mobile), 0) AS BIGINT) AS mobile_views FROM s GROUP BY ALL)
SELECT *, CASE WHEN mobile_views + desktop_views = 0 THEN NULL
               ELSE mobile_views / (mobile_views + desktop_views) END AS mobile_share FROM g
