WITH done AS (
  SELECT CASE WHEN path LIKE '%/hour=%' THEN 'hour' ELSE 'day' END AS grain, modified_at,
         make_timestamp(TRY_CAST(regexp_extract(path, 'year=([0-9]{4})', 1) AS INT), TRY_CAST(regexp_extract(path, 'month=([0-9]{2})', 1) AS INT),
                        TRY_CAST(regexp_extract(path, 'day=([0-9]{2})', 1) AS INT),
                        CASE WHEN path LIKE '%/hour=%' THEN TRY_CAST(regexp_extract(path, 'hour=([0-9]{2})', 1) AS INT) ELSE 0 END, 0, 0) AS period_start
  FROM report_files
  WHERE regexp_matches(path, '^format=csv/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}(/hour=[0-9]{2})?/_SUCCESS$')),
late AS (
  SELECT try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour, MAX(landed_at) AS landed_at
  FROM pageviews GROUP BY ALL),
todo AS (
  SELECT d.grain, d.period_start, 25 AS top_rank
  FROM done d JOIN late l
    ON l.hour >= d.period_start AND l.hour < d.period_start + CASE WHEN d.grain = 'hour' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END
  GROUP BY d.grain, d.period_start, d.modified_at HAVING MAX(l.landed_at) > d.modified_at),
pv AS (
  SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS hour
  FROM pageviews),
complete AS (
  SELECT t.grain, t.period_start, t.top_rank
  FROM todo t JOIN (SELECT DISTINCT hour FROM pv) h
    ON h.hour >= t.period_start AND h.hour < t.period_start + CASE WHEN t.grain = 'hour' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END
  GROUP BY ALL HAVING COUNT(*) = CASE WHEN t.grain = 'hour' THEN 1 ELSE 24 END),
totals AS (
  SELECT c.grain, c.period_start, c.top_rank, domain_code, page_title, CAST(SUM(count_views) AS BIGINT) AS count_views
  FROM complete c JOIN pv
    ON hour >= c.period_start AND hour < c.period_start + CASE WHEN c.grain = 'hour' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END
  WHERE NOT EXISTS (SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title)
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY grain, period_start, domain_code ORDER BY count_views DESC NULLS LAST) AS INTEGER) AS domain_rank
  FROM totals)
SELECT grain, period_start, domain_code, count_views, page_title, domain_rank FROM ranked WHERE domain_rank <= top_rank
