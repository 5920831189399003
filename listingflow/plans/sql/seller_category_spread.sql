WITH p AS (
  SELECT url, cat_name, reg_id,
         CASE WHEN regexp_matches(html, '<div id="uinfo"><a href="') THEN regexp_extract(html, '<div id="uinfo"><a href="([^"]*)"', 1) END AS seller
  FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
)
SELECT seller, count(DISTINCT url) AS urls, count(DISTINCT cat_name) AS categories, count(DISTINCT reg_id) AS regions,
       list_sort(list(DISTINCT cat_name)) AS cats
FROM p WHERE seller IS NOT NULL GROUP BY seller
HAVING count(DISTINCT cat_name) >= 2 OR count(DISTINCT reg_id) >= 2
