WITH p AS (
  SELECT 'index' AS source, status, html, fetched_at FROM index_pages
  UNION ALL
  SELECT 'item', status, html, fetched_at FROM item_pages
)
SELECT source, date_trunc('hour', fetched_at) AS window_start,
       count(*) FILTER (WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '') AS ok,
       count(*) FILTER (WHERE NOT ((status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '')) AS failed,
       count(*) FILTER (WHERE status >= 400) AS errors
FROM p GROUP BY 1, 2
