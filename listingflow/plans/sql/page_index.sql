SELECT p.id AS cat_id, p.name AS cat_name, r.id AS reg_id, r.name AS reg_name, CAST(n.page_no AS INTEGER) AS page_no,
       'https://www.listhub.example/en' || p.q_string || '/' || CAST(n.page_no AS VARCHAR) || r.q_string AS url
FROM property_types p, geo_regions r, range(1, 251) n(page_no)
