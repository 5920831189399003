WITH g AS (
  SELECT cat_name, coalesce(bool_or(contains(price, 'daily') OR contains(price, 'monthly')), false) AS rental
  FROM raw_items GROUP BY cat_name
), c AS (
  SELECT r.*, g.rental,
         replace(replace(replace(replace(replace(r.price, '$', ''), '֏', ''), '₽', ''), '€', ''), ',', '') AS clean
  FROM raw_items r JOIN g USING (cat_name)
), t AS (
  SELECT *, list_filter(regexp_split_to_array(trim(regexp_replace(clean, '\s+', ' ', 'g')), ' '), lambda x: x <> '') AS tok
  FROM c
), a AS (
  SELECT *,
         CASE WHEN price IS NULL THEN NULL
              WHEN rental THEN CASE WHEN len(tok) BETWEEN 1 AND 2 AND regexp_full_match(tok[1], '[0-9]+') THEN CAST(tok[1] AS BIGINT) END
              ELSE CASE WHEN regexp_full_match(trim(clean), '[0-9]+') THEN CAST(trim(clean) AS BIGINT) END END AS amount
  FROM t
)
, f AS (
  SELECT cat_name, reg_id, currency, item_id, price, amount,
         coalesce(CAST(nullif(regexp_extract(list_filter(attrs, lambda x: x.name = 'floor_area')[-1].value, '([0-9]+)', 1), '') AS BIGINT), 0) AS area
  FROM a WHERE NOT rental AND amount IS NOT NULL AND amount > 0
), once AS (
  SELECT DISTINCT cat_name, reg_id, currency, item_id, price, amount, area FROM f WHERE area > 0 AND item_id IS NOT NULL
  UNION ALL
  SELECT cat_name, reg_id, currency, item_id, price, amount, area FROM f WHERE area > 0 AND item_id IS NULL
)
SELECT cat_name, reg_id, currency, count(*) AS n, avg(amount / area) AS avg_ppsqm FROM once GROUP BY 1, 2, 3
