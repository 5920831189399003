WITH target AS (SELECT * FROM raw_items WHERE scraped_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
batch AS (SELECT * FROM raw_items WHERE scraped_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
ins AS (
  SELECT cat_name, count(*) AS inserted FROM (
    SELECT DISTINCT cat_name, item_id FROM batch WHERE item_id IS NOT NULL
    EXCEPT SELECT DISTINCT cat_name, item_id FROM target WHERE item_id IS NOT NULL
  ) GROUP BY cat_name
)
SELECT b.cat_name, count(*) AS offered, count(*) FILTER (WHERE b.item_id IS NULL) AS no_id,
       coalesce(any_value(i.inserted), 0) AS inserted,
       count(*) - count(*) FILTER (WHERE b.item_id IS NULL) - coalesce(any_value(i.inserted), 0) AS known
FROM batch b LEFT JOIN ins i USING (cat_name) GROUP BY b.cat_name
