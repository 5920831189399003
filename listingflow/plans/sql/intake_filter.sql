SELECT fetch_id, url, status, fetched_at, html FROM index_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
