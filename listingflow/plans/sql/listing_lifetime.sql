WITH p AS (
  SELECT url, cat_name, fetch_id, fetched_at, status,
         (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '' AS ok
  FROM item_pages
), u AS (
  SELECT url,
         arg_min(cat_name, (fetched_at, fetch_id)) FILTER (WHERE ok) AS cat_name,
         min(fetched_at) FILTER (WHERE ok) AS first_ok,
         max(fetched_at) FILTER (WHERE ok) AS last_ok,
         max(fetched_at) FILTER (WHERE status = 404) AS last_404,
         count(*) FILTER (WHERE ok) AS n_ok
  FROM p GROUP BY url
)
SELECT cat_name, count(*) AS listings,
       avg((epoch_us(last_ok) - epoch_us(first_ok)) / 86400000000.0) AS avg_days,
       max((epoch_us(last_ok) - epoch_us(first_ok)) / 86400000000.0) AS max_days,
       count(*) FILTER (WHERE last_404 > last_ok) AS gone_after
FROM u WHERE n_ok > 0 GROUP BY cat_name
