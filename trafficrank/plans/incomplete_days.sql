WITH files AS (
  SELECT source_file, MIN(landed_at) AS landed_at FROM (
    SELECT source_file, landed_at FROM pageviews UNION ALL SELECT source_file, landed_at FROM landing_lines) GROUP BY source_file),
fh AS (SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS period_start FROM files)
, hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-16 23:00:00', INTERVAL 1 HOUR)) AS h),
m AS (SELECT h, h IN (SELECT period_start FROM fh WHERE period_start IS NOT NULL) AS present FROM hours)
SELECT CAST(h AS DATE) AS day, CAST(COUNT(*) FILTER (WHERE present) AS INTEGER) AS hours_present,
       COALESCE(list_sort(list(CAST(hour(h) AS INTEGER)) FILTER (WHERE NOT present)), []) AS missing_hours
FROM m GROUP BY ALL HAVING COUNT(*) FILTER (WHERE present) < 24
