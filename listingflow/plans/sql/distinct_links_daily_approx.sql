WITH pages AS (
  SELECT * FROM index_pages
  WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
), caps AS (
  SELECT fetch_id, cat_id, reg_id, fetched_at, regexp_extract_all(html, 'href="/en/item/([^"]*)"', 1) AS l FROM pages
), occ AS (
  SELECT fetch_id, cat_id, reg_id, fetched_at, unnest(l) AS t, generate_subscripts(l, 1) AS i FROM caps
), links AS (
  SELECT fetch_id, cat_id, reg_id, fetched_at, i,
         'https://www.listhub.example/en/item/' || t AS url
  FROM occ
), firsts AS (
  SELECT fetch_id, any_value(cat_id) AS cat_id, any_value(reg_id) AS reg_id, any_value(fetched_at) AS fetched_at,
         url, min(i) AS first_i
  FROM links GROUP BY fetch_id, url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY first_i) AS pos FROM firsts
), disc AS (
  SELECT url, arg_min(cat_id, (fetched_at, fetch_id, pos)) AS cat_id, arg_min(reg_id, (fetched_at, fetch_id, pos)) AS reg_id,
         arg_min(fetch_id, (fetched_at, fetch_id, pos)) AS fetch_id
  FROM ranked GROUP BY url
)
SELECT p.day, p.pages, coalesce(u.urls, 0) AS urls
FROM (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pages FROM pages GROUP BY 1) p
LEFT JOIN (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT url) AS urls FROM ranked GROUP BY 1) u
ON p.day = u.day
