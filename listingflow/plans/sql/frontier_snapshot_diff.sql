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
),
h AS (
  SELECT f.url_id, f.url,
         CASE WHEN d.url IS NOT NULL THEN d.cat_id ELSE f.cat_id END AS cat_id,
         CASE WHEN d.url IS NOT NULL THEN d.reg_id ELSE f.reg_id END AS reg_id,
         CASE WHEN d.url IS NOT NULL THEN 0 ELSE f.retrieved END AS retrieved,
         f.created_at
  FROM frontier f LEFT JOIN disc d ON f.url = d.url
  UNION ALL
  SELECT (SELECT max(url_id) FROM frontier) + row_number() OVER (ORDER BY d.url) AS url_id, d.url, d.cat_id, d.reg_id,
         0 AS retrieved, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS created_at
  FROM disc d WHERE d.url NOT IN (SELECT url FROM frontier)
), gone AS (
  SELECT DISTINCT url FROM item_pages WHERE status = 404
), after AS (
  SELECT * FROM h WHERE url NOT IN (SELECT url FROM gone)
), d AS (
  SELECT coalesce(a.url, b.url) AS url,
         CASE WHEN b.url IS NULL THEN 'added'
              WHEN a.url IS NULL THEN 'retired'
              WHEN b.retrieved = 1 AND a.retrieved = 0 THEN 'reopened'
              WHEN b.retrieved = 0 AND a.retrieved = 1 THEN 'marked'
              WHEN b.cat_id IS DISTINCT FROM a.cat_id OR b.reg_id IS DISTINCT FROM a.reg_id
                   OR b.retrieved IS DISTINCT FROM a.retrieved THEN 'moved'
              WHEN b.url_id IS DISTINCT FROM a.url_id OR b.created_at IS DISTINCT FROM a.created_at THEN 'rekeyed'
         END AS change,
         coalesce(a.url_id, b.url_id) AS url_id,
         b.cat_id AS old_cat_id, a.cat_id AS new_cat_id, b.reg_id AS old_reg_id, a.reg_id AS new_reg_id,
         b.retrieved AS old_retrieved, a.retrieved AS new_retrieved
  FROM frontier b FULL OUTER JOIN after a ON a.url = b.url
)
SELECT * FROM d WHERE change IS NOT NULL
