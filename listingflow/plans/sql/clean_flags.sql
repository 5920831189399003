SELECT DISTINCT name, value,
       CAST(CASE WHEN name = 'new_construction' AND value = 'Yes' THEN 1
                 WHEN name = 'elevator' AND value = 'Available' THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)) WHERE name IN ('new_construction', 'elevator')
