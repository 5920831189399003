WITH v AS (SELECT DISTINCT value FROM (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)) WHERE name = 'utility_payments')
SELECT value,
       CAST(CASE WHEN value IS NULL THEN 0 WHEN contains(value, 'Not included') THEN 10 WHEN contains(value, 'Included') THEN 11
            WHEN contains(value, 'By Agreement') THEN 12
            WHEN regexp_full_match(trim(value), '[0-9]+') THEN CAST(trim(value) AS INTEGER) END AS INTEGER) AS code,
       value IS NULL OR contains(value, 'Not included') OR contains(value, 'Included') OR contains(value, 'By Agreement')
         OR regexp_full_match(trim(value), '[0-9]+') AS ok
FROM v
