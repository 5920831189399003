SELECT fetch_id, 'https://www.listhub.example' || regexp_extract(html, 'href="([^"]*)">Next >', 1) AS next_url
FROM index_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '' AND regexp_matches(html, 'href="([^"]*)">Next >')
