WITH first AS (
  SELECT url, min(fetched_at) AS f FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '' GROUP BY url
), l AS (
  SELECT fr.cat_id, epoch(first.f - fr.created_at) / 3600.0 AS lag FROM frontier fr JOIN first USING (url)
)
SELECT cat_id, count(*) AS urls, quantile_disc(lag, 0.5) AS median_h, count(*) FILTER (WHERE lag < 0) AS negative
FROM l GROUP BY cat_id
