WITH l AS (
  SELECT source_file, line, regexp_replace(line, '\r$', '') AS t FROM landing_lines),
s AS (SELECT *, string_split(t, ' ') AS f FROM l),
c AS (SELECT *,
  CASE WHEN t = '' THEN 'empty'
       WHEN NOT regexp_matches(t, '^[^ ]+ [^ ]+ [^ ]+ [^ ]+$') THEN 'bad_shape'
       WHEN NOT (regexp_matches(f[3], '^-?[0-9]+$') AND try_cast(f[3] AS BIGINT) IS NOT NULL
                 AND regexp_matches(f[4], '^-?[0-9]+$') AND try_cast(f[4] AS BIGINT) IS NOT NULL) THEN 'bad_number'
  END AS reason FROM s)
SELECT source_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE reason = 'empty') AS empty_lines,
       COUNT(*) FILTER (WHERE reason = 'bad_shape') AS bad_shape, COUNT(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       COUNT(*) FILTER (WHERE contains(t, '"')) AS quoted
FROM c GROUP BY source_file
