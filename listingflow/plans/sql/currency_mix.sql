SELECT cat_name, currency, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY cat_name) AS share
FROM raw_items GROUP BY cat_name, currency
