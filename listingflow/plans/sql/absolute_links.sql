SELECT DISTINCT t AS link,
       CASE WHEN regexp_full_match(t, '([A-Za-z0-9._~!$&''()*+,;=:@/?-]|%[0-9A-Fa-f]{2})*(#([A-Za-z0-9._~!$&''()*+,;=:@/?-]|%[0-9A-Fa-f]{2})*)?')
                 AND NOT regexp_matches(t, '^[^/?#]*:')
            THEN 'https://www.listhub.example/en/item/' || t END AS url
FROM (SELECT unnest(regexp_extract_all(html, 'href="/en/item/([^"]*)"', 1)) AS t
      FROM index_pages WHERE (status IS NULL OR status < 300) AND html IS NOT NULL AND html <> '')
