WITH v AS (SELECT DISTINCT name, value FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)) WHERE name IN ('children_are_welcome', 'pets_allowed'))
SELECT name, value,
       CAST(CASE WHEN value IS NULL THEN 0 WHEN contains(value, 'No') THEN 10 WHEN contains(value, 'Yes') THEN 11
            WHEN contains(value, 'Negotiable') THEN 12
            WHEN regexp_full_match(trim(value), '[0-9]+') THEN CAST(trim(value) AS INTEGER) END AS INTEGER) AS code,
       value IS NULL OR contains(value, 'No') OR contains(value, 'Yes') OR contains(value, 'Negotiable')
         OR regexp_full_match(trim(value), '[0-9]+') AS ok
FROM v
