WITH a AS (SELECT cat_name, a.name AS name, a.value AS value FROM (SELECT cat_name, unnest(attrs) AS a FROM raw_items)),
bad_counts AS (
  SELECT cat_name, name, value FROM a
  WHERE name IN ('floors_in_the_building', 'number_of_rooms', 'number_of_bathrooms', 'floor') AND value IS NOT NULL
    AND NOT regexp_full_match(trim(replace(value, '+', '')), '[+-]?[0-9]+')
), bad_codes AS (
  SELECT cat_name, name, value FROM a
  WHERE name IN ('children_are_welcome', 'pets_allowed') AND value IS NOT NULL
    AND NOT (contains(value, 'No') OR contains(value, 'Yes') OR contains(value, 'Negotiable')
             OR regexp_full_match(trim(value), '[0-9]+'))
), bad_utility AS (
  SELECT cat_name, name, value FROM a
  WHERE name = 'utility_payments' AND value IS NOT NULL
    AND NOT (contains(value, 'Not included') OR contains(value, 'Included') OR contains(value, 'By Agreement')
             OR regexp_full_match(trim(value), '[0-9]+'))
), rental AS (
  SELECT cat_name FROM raw_items GROUP BY cat_name
  HAVING coalesce(bool_or(contains(price, 'daily') OR contains(price, 'monthly')), false)
), tok AS (
  SELECT cat_name, price,
         list_filter(regexp_split_to_array(trim(regexp_replace(
           replace(replace(replace(replace(replace(price, '$', ''), '֏', ''), '₽', ''), '€', ''), ',', ''),
           '\s+', ' ', 'g')), ' '), lambda x: x <> '') AS t
  FROM raw_items WHERE price IS NOT NULL AND cat_name IN (SELECT cat_name FROM rental)
), bad_prices AS (
  SELECT cat_name, 'price' AS name, price AS value FROM tok
  WHERE NOT (len(t) BETWEEN 1 AND 2 AND regexp_full_match(coalesce(t[1], ''), '[0-9]+'))
)
SELECT cat_name, name, value, count(*) AS rows
FROM (SELECT * FROM bad_counts UNION ALL SELECT * FROM bad_codes UNION ALL SELECT * FROM bad_utility
      UNION ALL SELECT * FROM bad_prices)
GROUP BY cat_name, name, value
