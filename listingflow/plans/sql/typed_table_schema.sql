WITH n AS (SELECT cat_name, count(*) AS n FROM raw_items GROUP BY cat_name),
r AS (SELECT row_number() OVER () AS rid, * FROM raw_items),
a AS (SELECT rid, cat_name, u.name AS name, u.value AS value FROM (SELECT rid, cat_name, unnest(attrs) AS u FROM r)),
attr_c AS (SELECT cat_name, name, count(DISTINCT rid) FILTER (WHERE value IS NOT NULL) AS c, false AS fixed FROM a GROUP BY 1, 2),
fixed_c AS (
  SELECT cat_name, name, c, true AS fixed FROM (
    SELECT cat_name, count(item_id) AS item_id, count(cat_id) AS cat_id, count(currency) AS currency,
           count(address) AS address, count(price) AS price, count(date_posted) AS date_posted,
           count(scraped_at) AS scraped_at, count(reg_id) AS reg_id
    FROM raw_items GROUP BY cat_name
  ) UNPIVOT (c FOR name IN (item_id, cat_id, currency, address, price, date_posted, scraped_at, reg_id))
),
kept AS (
  SELECT allc.cat_name, name, fixed FROM (SELECT * FROM attr_c UNION ALL SELECT * FROM fixed_c) allc JOIN n USING (cat_name)
  WHERE n.n < 5 OR c >= floor(n.n / 5)
)
, cols AS (
  SELECT cat_name,
         CASE WHEN fixed THEN CASE name WHEN 'item_id' THEN 'id' WHEN 'scraped_at' THEN 'datetime' ELSE name END ELSE name END AS "column"
  FROM kept
  UNION SELECT DISTINCT cat_name, 'cat_name' FROM kept
)
SELECT DISTINCT cat_name, "column",
       CASE WHEN "column" = 'id' THEN 'char(64)' WHEN "column" = 'date_posted' THEN 'date'
            WHEN "column" = 'datetime' THEN 'timestamp' WHEN "column" = 'price' THEN 'bigint'
            WHEN "column" IN ('reg_id', 'cat_id') THEN 'int'
            WHEN "column" IN ('floor_area', 'land_area', 'room_area', 'floors_in_the_building', 'number_of_rooms',
                              'number_of_bathrooms', 'floor') THEN 'bigint'
            WHEN "column" IN ('children_are_welcome', 'pets_allowed', 'utility_payments', 'new_construction', 'elevator') THEN 'int'
            WHEN "column" = 'ceiling_height' THEN 'double' ELSE 'string' END AS type,
       "column" = 'id' AS is_key
FROM cols
