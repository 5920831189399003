WITH existing AS (SELECT id, name, q_string FROM property_types WHERE id % 2 = 1),
incoming AS (
  SELECT name, q_string, 0 AS k, id FROM property_types
  UNION ALL
  SELECT name, q_string || '/x', 1, id FROM property_types
),
firsts AS (
  SELECT q_string, arg_min(name, (k, id)) AS name, min((k, id)) AS seq FROM incoming GROUP BY q_string
),
fresh AS (SELECT * FROM firsts WHERE q_string NOT IN (SELECT q_string FROM existing))
SELECT id, name, q_string FROM existing
UNION ALL
SELECT CAST((SELECT max(id) FROM existing) + row_number() OVER (ORDER BY seq) AS INTEGER), name, q_string FROM fresh
