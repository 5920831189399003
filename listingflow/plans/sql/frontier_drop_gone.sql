SELECT * FROM frontier
WHERE url NOT IN (SELECT url FROM item_pages WHERE status = 404 AND url IS NOT NULL)
