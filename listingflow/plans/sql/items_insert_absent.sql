WITH target AS (
  SELECT * FROM raw_items WHERE scraped_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' AND item_id IS NOT NULL
), batch AS (
  SELECT * FROM raw_items WHERE scraped_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND item_id IS NOT NULL
), t1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cat_name, item_id
                 ORDER BY scraped_at, address NULLS FIRST, price NULLS FIRST, reg_id, currency, date_posted) AS rn FROM target) WHERE rn = 1
), b1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cat_name, item_id
                 ORDER BY scraped_at, address NULLS FIRST, price NULLS FIRST, reg_id, currency, date_posted) AS rn FROM batch) WHERE rn = 1
)
SELECT cat_name, item_id, reg_id, currency, address, price, date_posted, scraped_at FROM t1
UNION ALL
SELECT cat_name, item_id, reg_id, currency, address, price, date_posted, scraped_at FROM b1
WHERE (cat_name, item_id) NOT IN (SELECT (cat_name, item_id) FROM t1)
