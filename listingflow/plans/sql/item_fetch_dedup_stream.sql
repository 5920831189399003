SELECT url, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id, min(fetched_at) AS fetched_at
FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '' GROUP BY url
