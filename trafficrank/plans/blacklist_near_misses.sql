WITH pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
clean AS (
  SELECT * FROM pv WHERE NOT EXISTS (
    SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title))
, fb AS (SELECT DISTINCT lower(regexp_replace(domain_code, '^\s+|\s+$', '', 'g')) AS fd,
                         lower(regexp_replace(page_title, '^\s+|\s+$', '', 'g')) AS ft FROM blocked_pages
         WHERE domain_code IS NOT NULL AND page_title IS NOT NULL)
SELECT domain_code, page_title, COUNT(*) AS rows, CAST(COALESCE(SUM(count_views), 0) AS BIGINT) AS views
FROM clean c WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
  AND EXISTS (SELECT 1 FROM fb WHERE fb.fd = lower(regexp_replace(c.domain_code, '^\s+|\s+$', '', 'g'))
              AND fb.ft = lower(regexp_replace(c.page_title, '^\s+|\s+$', '', 'g')))
GROUP BY ALL
