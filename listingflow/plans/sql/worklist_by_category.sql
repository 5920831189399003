WITH w AS (
  SELECT u.cat_id, u.reg_id, any_value(p.name) AS cat_name,
         list_sort(array_agg(u.url)) AS urls,
         array_to_string(list_sort(list_distinct(array_agg(r.name))), ',') AS reg_name,
         count(*) AS n
  FROM frontier u
  JOIN property_types p ON u.cat_id = p.id
  JOIN geo_regions r ON u.reg_id = r.id
  WHERE u.retrieved = 0
  GROUP BY u.cat_id, u.reg_id
)
SELECT cat_name,
       array_agg({'cat_id': cat_id, 'reg_id': reg_id, 'cat_name': cat_name, 'urls': urls, 'reg_name': reg_name}
                 ORDER BY cat_id, reg_id) AS groups,
       CAST(sum(n) AS BIGINT) AS n_urls
FROM w GROUP BY cat_name
