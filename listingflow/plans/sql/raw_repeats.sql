SELECT item_id, cat_name, scraped_at, count(*) AS copies
FROM raw_items
GROUP BY item_id, cat_id, cat_name, reg_id, currency, address, price, date_posted, scraped_at, attrs
HAVING count(*) >= 2
