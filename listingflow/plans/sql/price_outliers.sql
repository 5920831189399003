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
, once AS (
  SELECT DISTINCT cat_name, currency, item_id, price, amount FROM a WHERE amount IS NOT NULL AND amount <> 0 AND item_id IS NOT NULL
  UNION ALL
  SELECT cat_name, currency, item_id, price, amount FROM a WHERE amount IS NOT NULL AND amount <> 0 AND item_id IS NULL
), m AS (SELECT cat_name, currency, quantile_disc(amount, 0.5) AS m FROM once GROUP BY 1, 2)
SELECT DISTINCT o.cat_name, o.currency, o.price, o.amount / m.m AS ratio
FROM once o JOIN m ON o.cat_name = m.cat_name AND o.currency IS NOT DISTINCT FROM m.currency
WHERE o.amount > 10 * m.m OR o.amount < m.m / 10
