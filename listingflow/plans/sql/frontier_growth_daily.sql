WITH d AS (
  SELECT cat_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS new_urls
  FROM frontier GROUP BY 1, 2
)
SELECT cat_id, day, new_urls,
       CAST(sum(new_urls) OVER (PARTITION BY cat_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM d
