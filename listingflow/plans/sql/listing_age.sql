WITH a AS (SELECT cat_name, CAST(floor(epoch(scraped_at - date_posted) / 86400) AS BIGINT) AS age FROM raw_items)
SELECT cat_name, count(*) AS rows, min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age,
       count(*) FILTER (WHERE age > 30) AS over_30
FROM a GROUP BY cat_name
