SELECT url_id, cat_id, reg_id,
       (cat_id IS NULL OR cat_id NOT IN (SELECT id FROM property_types)) AS bad_cat,
       (reg_id IS NULL OR reg_id NOT IN (SELECT id FROM geo_regions)) AS bad_reg
FROM frontier
WHERE cat_id IS NULL OR cat_id NOT IN (SELECT id FROM property_types)
   OR reg_id IS NULL OR reg_id NOT IN (SELECT id FROM geo_regions)
