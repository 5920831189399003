WITH p AS (
  SELECT fetch_id, url, cat_id, reg_id, cat_name, fetched_at, html,
         CASE WHEN regexp_matches(html, '<meta itemprop="priceCurrency" content="') THEN regexp_extract(html, '<meta itemprop="priceCurrency" content="([^"]*)"', 1) END AS currency,
         CASE WHEN regexp_matches(html, '<span class="price">') THEN regexp_extract(html, '(?s)<span class="price">([^<]*)</span>', 1) END AS price,
         CASE WHEN regexp_matches(html, '<div class="loc">') THEN regexp_extract(html, '(?s)<div class="loc">([^<]*)</div>', 1) END AS loc,
         CASE WHEN regexp_matches(html, '<div id="uinfo"><a href="') THEN regexp_extract(html, '<div id="uinfo"><a href="([^"]*)"', 1) END AS seller,
         CASE WHEN regexp_matches(html, '(?s)<ol><li>.*?</li><li>.*?</li><li>.*?</li><li><span>') THEN regexp_extract(html, '(?s)<ol><li>.*?</li><li>.*?</li><li>.*?</li><li><span>([^<]*)</span>', 1) END AS crumb_type,
         CASE WHEN regexp_matches(html, '(?s)<div id="crumb"><ol>.*?<div><span>') THEN regexp_extract(html, '(?s)<div id="crumb"><ol>.*?<div><span>([^<]*)</span>', 1) END AS crumb_deal,
         CASE WHEN regexp_matches(html, '<div class="footer"><span[^>]*>[^<]*</span><span[^>]*>[^<]*</span><span>') THEN regexp_extract(html, '(?s)<div class="footer"><span[^>]*>[^<]*</span><span[^>]*>[^<]*</span><span>([^<]*)</span>', 1) END AS renewed,
         CASE WHEN regexp_matches(html, '<span itemprop="datePosted">') THEN regexp_extract(html, '(?s)<span itemprop="datePosted">([^<]*)</span>', 1) END AS posted
  FROM item_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> ''
), q AS (
  SELECT *,
         CASE WHEN crumb_type IS NOT NULL AND crumb_deal IS NOT NULL THEN replace(lower(crumb_type || '_' || crumb_deal), ' ', '_') END AS actual,
         list_filter(regexp_split_to_array(trim(regexp_replace(coalesce(renewed, posted), '\s+', ' ', 'g')), ' '), lambda x: x <> '')[2] AS tok
  FROM p
), r AS (
  SELECT *,
         CASE WHEN regexp_full_match(tok, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN
           try_strptime(lpad(split_part(tok, '.', 1), 2, '0') || '.' || lpad(split_part(tok, '.', 2), 2, '0') || '.' || split_part(tok, '.', 3), '%d.%m.%Y') END AS d
  FROM q
)
SELECT fetch_id, actual, coalesce(actual <> cat_name, false) AS differs,
       CASE WHEN actual <> cat_name THEN cat_id END AS cat_id_out
FROM r
