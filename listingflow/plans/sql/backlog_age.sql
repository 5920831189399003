WITH p AS (
  SELECT pt.name AS cat_name,
         floor(epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00' - f.created_at) / 86400) AS age_days
  FROM frontier f LEFT JOIN property_types pt ON f.cat_id = pt.id
  WHERE f.retrieved = 0
)
SELECT cat_name,
       CASE WHEN age_days < 0 THEN 'future' WHEN age_days <= 6 THEN '0-6' WHEN age_days <= 29 THEN '7-29'
            WHEN age_days <= 89 THEN '30-89' ELSE '90+' END AS band,
       count(*) AS urls
FROM p GROUP BY 1, 2
