WITH bl AS (SELECT domain_code, page_title, COUNT(*) AS copies FROM blocked_pages GROUP BY ALL),
unused AS (SELECT * FROM bl WHERE NOT EXISTS (
  SELECT 1 FROM pageviews v WHERE v.domain_code = bl.domain_code AND v.page_title = bl.page_title)),
folded AS (SELECT DISTINCT lower(regexp_replace(domain_code, '^\s+|\s+$', '', 'g')) AS fd,
                           lower(regexp_replace(page_title, '^\s+|\s+$', '', 'g')) AS ft FROM pageviews)
SELECT domain_code, page_title,
       CASE WHEN domain_code IS NULL OR page_title IS NULL THEN 'null_field'
            WHEN EXISTS (SELECT 1 FROM folded WHERE fd = lower(regexp_replace(unused.domain_code, '^\s+|\s+$', '', 'g'))
                         AND ft = lower(regexp_replace(unused.page_title, '^\s+|\s+$', '', 'g'))) THEN 'variant'
            ELSE 'absent' END AS reason, copies
FROM unused
