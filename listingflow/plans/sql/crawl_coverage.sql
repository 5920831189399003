WITH per_page AS (
  SELECT cat_id, reg_id, page_no, count(*) AS rows,
         bool_or(coalesce((status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '', false)) AS ok
  FROM index_pages GROUP BY 1, 2, 3
), per_pair AS (
  SELECT cat_id, reg_id, count(*) FILTER (WHERE ok) AS fetched, count(*) FILTER (WHERE NOT ok) AS failed,
         sum(rows) - count(*) AS retries
  FROM per_page GROUP BY 1, 2
)
SELECT p.id AS cat_id, r.id AS reg_id,
       coalesce(x.fetched, 0) AS fetched, coalesce(x.failed, 0) AS failed,
       250 - coalesce(x.fetched, 0) - coalesce(x.failed, 0) AS missing,
       CAST(coalesce(x.retries, 0) AS BIGINT) AS retries
FROM property_types p CROSS JOIN geo_regions r
LEFT JOIN per_pair x ON x.cat_id = p.id AND x.reg_id = r.id
