WITH p AS (
  SELECT fetch_id, regexp_extract_all(html, '(?s)<div class="t">(.*?)</div>', 1) AS t,
         regexp_extract_all(html, '(?s)<div class="i">(.*?)</div>', 1) AS v
  FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
), e AS (
  SELECT fetch_id, unnest(t) AS title, unnest(v[1:len(t)]) AS value, generate_subscripts(t, 1) AS i
  FROM p WHERE len(v) >= len(t)
), n AS (
  SELECT fetch_id, lower(replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), ' ', '_')) AS name, value, i FROM e
)
SELECT fetch_id, name, arg_max(value, i) AS value FROM n
WHERE name NOT IN ('description', 'prepayment', 'number_of_guests', 'lease_type', 'minimum_rental_period',
                   'noise_after_hours', 'mortgage_is_possible', 'handover_date', 'places_nearby')
GROUP BY fetch_id, name
