SELECT url_id, url, cat_id, reg_id,
       CASE WHEN url IN (SELECT url FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '') THEN 1 ELSE retrieved END AS retrieved,
       created_at
FROM frontier
