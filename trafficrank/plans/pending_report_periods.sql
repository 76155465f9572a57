WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-14 23:00:00', INTERVAL 1 HOUR)) AS period_start),
d AS (SELECT period_start, printf('format=csv/year=%04d/month=%02d/day=%02d/hour=%02d', year(period_start), month(period_start),
                                 day(period_start), hour(period_start)) AS output_dir FROM hours)
SELECT period_start, output_dir,
       EXISTS (SELECT 1 FROM report_files f WHERE f.path LIKE d.output_dir || '/%' AND f.path <> d.output_dir || '/_SUCCESS'
               AND f.path NOT LIKE d.output_dir || '/_temporary/%') AS has_report_file
FROM d WHERE NOT EXISTS (SELECT 1 FROM report_files f WHERE f.path = d.output_dir || '/_SUCCESS')
