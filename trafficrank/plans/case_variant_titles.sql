SELECT domain_code, lower(page_title) AS folded_title, COUNT(DISTINCT page_title) AS variants,
       CAST(SUM(count_views) AS BIGINT) AS views
FROM pageviews WHERE domain_code IS NOT NULL AND page_title IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT page_title) >= 2
