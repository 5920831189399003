WITH page AS (
  SELECT html FROM dimension_pages WHERE kind = 'regions' ORDER BY fetched_at DESC, page_id DESC LIMIT 1
), e AS (
  SELECT unnest(regexp_extract_all(html, '<div class="i" data-name="([^"]*)" data-value="[^"]*"', 1)) AS name,
         unnest(regexp_extract_all(html, '<div class="i" data-name="[^"]*" data-value="([^"]*)"', 1)) AS value,
         generate_subscripts(regexp_extract_all(html, '<div class="i" data-name="([^"]*)"', 1), 1) AS pos
  FROM page
), f AS (SELECT * FROM e WHERE regexp_matches(name, '^[A-z]')),
inner_ AS (SELECT * FROM f WHERE pos > (SELECT min(pos) FROM f) AND pos < (SELECT max(pos) FROM f)),
firsts AS (SELECT name, arg_min('?n=' || value, pos) AS q_string, min(pos) AS pos FROM inner_ GROUP BY name),
byq AS (SELECT q_string, arg_min(name, pos) AS name, min(pos) AS pos FROM firsts GROUP BY q_string),
fresh AS (SELECT * FROM byq WHERE q_string NOT IN (SELECT q_string FROM geo_regions))
SELECT id, name, q_string FROM geo_regions
UNION ALL
SELECT CAST((SELECT max(id) FROM geo_regions) + row_number() OVER (ORDER BY pos) AS INTEGER), name, q_string FROM fresh
