SELECT DISTINCT name, value,
       coalesce(CAST(nullif(regexp_extract(value, '([0-9]+)', 1), '') AS BIGINT), 0) AS area
FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)) WHERE name IN ('floor_area', 'land_area', 'room_area')
