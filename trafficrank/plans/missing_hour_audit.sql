WITH files AS (
  SELECT source_file, MIN(landed_at) AS landed_at FROM (
    SELECT source_file, landed_at FROM pageviews UNION ALL SELECT source_file, landed_at FROM landing_lines) GROUP BY source_file),
fh AS (SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS period_start FROM files)
, hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-16 23:00:00', INTERVAL 1 HOUR)) AS period_start)
SELECT period_start, printf('%04d/%04d-%02d/pageviews-%04d%02d%02d-%02d0000.gz', year(period_start), year(period_start),
       month(period_start), year(period_start), month(period_start), day(period_start), hour(period_start)) AS expected_file
FROM hours WHERE period_start NOT IN (SELECT period_start FROM fh WHERE period_start IS NOT NULL)
