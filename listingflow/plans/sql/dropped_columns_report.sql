WITH early_items AS (SELECT * FROM raw_items WHERE scraped_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
n AS (SELECT cat_name, count(*) AS n FROM early_items GROUP BY cat_name),
r AS (SELECT row_number() OVER () AS rid, * FROM early_items),
a AS (SELECT rid, cat_name, u.name AS name, u.value AS value FROM (SELECT rid, cat_name, unnest(attrs) AS u FROM r)),
attr_c AS (SELECT cat_name, name, count(DISTINCT rid) FILTER (WHERE value IS NOT NULL) AS c, false AS fixed FROM a GROUP BY 1, 2),
fixed_c AS (
  SELECT cat_name, name, c, true AS fixed FROM (
    SELECT cat_name, count(item_id) AS item_id, count(cat_id) AS cat_id, count(currency) AS currency,
           count(address) AS address, count(price) AS price, count(date_posted) AS date_posted,
           count(scraped_at) AS scraped_at, count(reg_id) AS reg_id
    FROM early_items GROUP BY cat_name
  ) UNPIVOT (c FOR name IN (item_id, cat_id, currency, address, price, date_posted, scraped_at, reg_id))
),
kept AS (
  SELECT allc.cat_name, name, fixed FROM (SELECT * FROM attr_c UNION ALL SELECT * FROM fixed_c) allc JOIN n USING (cat_name)
  WHERE n.n < 5 OR c >= floor(n.n / 5)
)
, late_items AS (SELECT * FROM raw_items WHERE scraped_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
ln AS (SELECT cat_name, count(*) AS n FROM late_items GROUP BY cat_name),
lr AS (SELECT row_number() OVER () AS rid, * FROM late_items),
la AS (SELECT rid, cat_name, u.name AS name, u.value AS value FROM (SELECT rid, cat_name, unnest(attrs) AS u FROM lr)),
lc AS (SELECT cat_name, name, count(DISTINCT rid) FILTER (WHERE value IS NOT NULL) AS c FROM la GROUP BY 1, 2),
lkept AS (SELECT lc.cat_name, lc.name, lc.c FROM lc JOIN ln USING (cat_name) WHERE ln.n < 5 OR lc.c >= floor(ln.n / 5))
SELECT cat_name, name, c AS rows FROM lkept
WHERE cat_name IN (SELECT cat_name FROM early_items)
  AND (cat_name, name) NOT IN (SELECT (cat_name, name) FROM kept WHERE NOT fixed)
