WITH n AS (SELECT cat_name, count(*) AS rows FROM raw_items GROUP BY cat_name),
r AS (SELECT row_number() OVER () AS rid, cat_name, attrs FROM raw_items),
a AS (SELECT rid, cat_name, u.name AS name, u.value AS value FROM (SELECT rid, cat_name, unnest(attrs) AS u FROM r)),
p AS (SELECT cat_name, name, count(DISTINCT rid) FILTER (WHERE value IS NOT NULL) AS present FROM a GROUP BY 1, 2)
SELECT p.cat_name, p.name, n.rows, p.present, p.present / n.rows AS rate,
       (n.rows < 5 OR p.present >= floor(n.rows / 5)) AS kept
FROM p JOIN n USING (cat_name)
