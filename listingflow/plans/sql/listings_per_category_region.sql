SELECT r.cat_name, r.reg_id, g.name AS reg_name, count(*) AS records, count(DISTINCT r.item_id) AS listings,
       count(*) FILTER (WHERE r.item_id IS NULL) AS no_id
FROM raw_items r LEFT JOIN geo_regions g ON r.reg_id = g.id
GROUP BY r.cat_name, r.reg_id, g.name
