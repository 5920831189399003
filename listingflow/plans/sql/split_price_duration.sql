WITH rental AS (
  SELECT cat_name FROM raw_items GROUP BY cat_name
  HAVING coalesce(bool_or(contains(price, 'daily') OR contains(price, 'monthly')), false)
), p AS (
  SELECT DISTINCT price FROM raw_items WHERE price IS NOT NULL AND cat_name IN (SELECT cat_name FROM rental)
), t AS (
  SELECT price,
         list_filter(regexp_split_to_array(trim(regexp_replace(
           replace(replace(replace(replace(replace(price, '$', ''), '֏', ''), '₽', ''), '€', ''), ',', ''),
           '\s+', ' ', 'g')), ' '), lambda x: x <> '') AS tok
  FROM p
), c AS (
  SELECT price, tok, len(tok) BETWEEN 1 AND 2 AND regexp_full_match(coalesce(tok[1], ''), '[0-9]+') AS ok FROM t
)
SELECT price, CASE WHEN ok THEN CAST(tok[1] AS BIGINT) END AS amount,
       CASE WHEN ok AND len(tok) = 2 THEN tok[2] END AS duration, ok
FROM c
