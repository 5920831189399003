WITH v AS (SELECT DISTINCT name, value FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items))
           WHERE name IN ('floors_in_the_building', 'number_of_rooms', 'number_of_bathrooms', 'floor')),
r AS (SELECT name, value, trim(replace(value, '+', '')) AS rest FROM v)
SELECT name, value,
       CASE WHEN value IS NULL THEN 0 WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN CAST(rest AS BIGINT) END AS count,
       value IS NULL OR regexp_full_match(rest, '[+-]?[0-9]+') AS ok
FROM r
