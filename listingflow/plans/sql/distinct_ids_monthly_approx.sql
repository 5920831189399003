SELECT cat_name, CAST(date_trunc('month', CAST(date_posted AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(DISTINCT item_id) AS ids, count(*) AS rows
FROM raw_items GROUP BY 1, 2
