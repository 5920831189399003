WITH c AS (
  SELECT url, translate(regexp_replace(regexp_replace(url, '[?#].*$', ''), '/+$', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical
  FROM frontier
)
SELECT canonical, list_sort(array_agg(url)) AS urls, count(*) AS n
FROM c GROUP BY canonical HAVING count(*) >= 2
