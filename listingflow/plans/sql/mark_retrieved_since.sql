SELECT url_id, url, cat_id, reg_id,
       CASE WHEN created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN 1 ELSE retrieved END AS retrieved,
       created_at
FROM frontier
