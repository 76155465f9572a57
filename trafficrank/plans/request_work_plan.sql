WITH t AS (
  SELECT run_id, 'start' AS which, execution_datetime AS s FROM run_requests
  UNION ALL SELECT run_id, 'end' AS which, end_datetime AS s FROM run_requests),
g AS (
  SELECT run_id, which, s,
         COALESCE(regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$'), false) AS ok,
         regexp_extract(s, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$',
                        ['y', 'mo', 'd', 'h', 'mi', 'se', 'off']) AS x
  FROM t),
o AS (
  SELECT *, replace(x.off, ':', '') AS od FROM g),
ts AS (
  SELECT run_id, which,
         CASE WHEN ok THEN
           try_strptime(printf('%s-%s-%s %s:%s:%s', x.y, x.mo, x.d, x.h,
                               CASE WHEN x.mi = '' THEN '00' ELSE x.mi END,
                               CASE WHEN x.se = '' THEN '00' ELSE x.se END), '%Y-%m-%d %H:%M:%S')
           - to_minutes(CASE WHEN x.off IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN left(od, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(od, 2, 2) AS INTEGER) * 60 + CAST(substr(od, 4, 2) AS INTEGER)) END)
         END AS v
  FROM o),
p AS (
  SELECT r.*, a.v AS start_ts, date_trunc('hour', b.v) AS end_ts,
         CASE WHEN r.hourly = false THEN 'day' ELSE 'hour' END AS grain,
         CASE WHEN r.hourly = false THEN date_trunc('day', a.v) ELSE date_trunc('hour', a.v) END AS first_period
  FROM run_requests r
  JOIN ts a ON a.run_id = r.run_id AND a.which = 'start'
  JOIN ts b ON b.run_id = r.run_id AND b.which = 'end'),
periods AS (
  SELECT p.*, unnest(CASE
      WHEN first_period IS NULL THEN []
      WHEN end_datetime IS NULL THEN [first_period]
      WHEN end_ts IS NULL OR end_ts <= first_period THEN []
      ELSE list_filter(generate_series(first_period, end_ts,
                                       CASE WHEN grain = 'hour' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END),
                       lambda x: x < end_ts) END) AS period_start
  FROM p WHERE start_ts IS NOT NULL AND NOT (end_datetime IS NOT NULL AND end_ts IS NULL)
          AND NOT (top_rank IS NOT NULL AND top_rank < 1))
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY grain, period_start ORDER BY requested_at DESC, run_id DESC) AS latest
  FROM periods),
wanted AS (
  SELECT grain, period_start,
         CAST(MAX(CASE WHEN latest = 1 THEN COALESCE(top_rank, 25) END) AS INTEGER) AS top_rank,
         bool_or(COALESCE(force_reprocess, false)) AS forced, COUNT(*) AS requests
  FROM ranked GROUP BY ALL),
done AS (
  SELECT CASE WHEN path LIKE '%/hour=%' THEN 'hour' ELSE 'day' END AS grain,
         make_timestamp(TRY_CAST(regexp_extract(path, 'year=([0-9]{4})', 1) AS INT), TRY_CAST(regexp_extract(path, 'month=([0-9]{2})', 1) AS INT),
                        TRY_CAST(regexp_extract(path, 'day=([0-9]{2})', 1) AS INT),
                        CASE WHEN path LIKE '%/hour=%' THEN TRY_CAST(regexp_extract(path, 'hour=([0-9]{2})', 1) AS INT) ELSE 0 END, 0, 0) AS period_start
  FROM report_files
  WHERE regexp_matches(path, '^format=csv/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}(/hour=[0-9]{2})?/_SUCCESS$'))
SELECT w.* FROM wanted w
WHERE w.forced OR NOT EXISTS (SELECT 1 FROM done d WHERE d.grain = w.grain AND d.period_start = w.period_start)
