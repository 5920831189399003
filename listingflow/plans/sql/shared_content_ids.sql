SELECT item_id, count(*) AS records,
       count(DISTINCT (cat_name, reg_id, address, date_posted, attrs)) AS variants,
       list_sort(list_distinct(array_agg(cat_name))) AS cats
FROM raw_items WHERE item_id IS NOT NULL
GROUP BY item_id
HAVING count(DISTINCT (cat_name, reg_id, address, date_posted, attrs)) >= 2
