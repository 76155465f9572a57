WITH files AS (
  SELECT source_file, MIN(landed_at) AS landed_at FROM (
    SELECT source_file, landed_at FROM pageviews UNION ALL SELECT source_file, landed_at FROM landing_lines) GROUP BY source_file),
fh AS (SELECT *, try_strptime(regexp_extract(source_file, 'pageviews-([0-9]{8}-[0-9]{2})0000', 1), '%Y%m%d-%H') AS period_start FROM files)
, d AS (SELECT source_file, period_start, landed_at,
               CAST(floor(epoch(landed_at - (period_start + INTERVAL 1 HOUR)) / 60) AS BIGINT) AS delay_minutes FROM fh)
SELECT * FROM d WHERE delay_minutes > 120
