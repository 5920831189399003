SELECT u.cat_id, u.reg_id, any_value(p.name) AS cat_name,
       array_to_string(list_sort(list_distinct(array_agg(r.name))), ',') AS reg_name,
       list_sort(array_agg(u.url)) AS urls, CAST(count(*) AS BIGINT) AS n_urls
FROM frontier u
JOIN property_types p ON u.cat_id = p.id
JOIN geo_regions r ON u.reg_id = r.id
WHERE u.retrieved = 0
GROUP BY u.cat_id, u.reg_id
