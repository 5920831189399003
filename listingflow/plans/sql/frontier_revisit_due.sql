WITH last AS (
  SELECT url, max(fetched_at) AS last_fetch FROM item_pages
  WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
  GROUP BY url
), d AS (
  SELECT f.url_id, f.url, f.cat_id, f.reg_id, f.retrieved, l.last_fetch,
         (epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(l.last_fetch)) / 86400000000.0 AS days_since
  FROM frontier f LEFT JOIN last l ON f.url = l.url
)
SELECT * FROM d WHERE last_fetch IS NULL OR days_since > 30
