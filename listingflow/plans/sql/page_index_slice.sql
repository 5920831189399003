WITH pairs AS (
  SELECT p.id AS cat_id, p.name AS cat_name, p.q_string AS cq, r.id AS reg_id, r.name AS reg_name, r.q_string AS rq
  FROM property_types p, geo_regions r ORDER BY p.id, r.id LIMIT 2 OFFSET 1
)
SELECT cat_id, cat_name, reg_id, reg_name, CAST(n.page_no AS INTEGER) AS page_no,
       'https://www.listhub.example/en' || cq || '/' || CAST(n.page_no AS VARCHAR) || rq AS url
FROM pairs, range(1, 251) n(page_no)
