WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-14 23:00:00', INTERVAL 1 HOUR)) AS period_start),
dirs AS (
  SELECT period_start, printf('format=csv/year=%04d/month=%02d/day=%02d/hour=%02d', year(period_start), month(period_start),
                              day(period_start), hour(period_start)) AS dir
  FROM hours),
source AS (
  SELECT try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS period_start, COUNT(*) AS source_rows,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM blocked_pages b WHERE b.domain_code = pv.domain_code AND b.page_title = pv.page_title)) AS blocked_rows,
         MAX(landed_at) AS landed_at
  FROM pageviews pv GROUP BY ALL),
joined AS (
  SELECT d.period_start, COALESCE(source_rows, 0) AS source_rows, COALESCE(blocked_rows, 0) AS blocked_rows, landed_at,
         (SELECT MAX(modified_at) FROM report_files f WHERE f.path = d.dir || '/_SUCCESS') AS done_at,
         EXISTS (SELECT 1 FROM report_files f WHERE starts_with(f.path, d.dir || '/')) AS listed
  FROM dirs d LEFT JOIN source s ON s.period_start = d.period_start)
SELECT period_start, CASE WHEN done_at IS NOT NULL THEN 'done' WHEN listed THEN 'failed' WHEN source_rows = 0 THEN 'no_source' ELSE 'not_run' END AS status,
       source_rows, blocked_rows, landed_at, done_at,
       CAST(floor((epoch_us(done_at) - epoch_us(landed_at)) / 60000000.0) AS BIGINT) AS wait_minutes
FROM joined
