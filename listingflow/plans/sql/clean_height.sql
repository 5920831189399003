SELECT DISTINCT value, CAST(nullif(regexp_extract(value, '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS height
FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)) WHERE name = 'ceiling_height'
