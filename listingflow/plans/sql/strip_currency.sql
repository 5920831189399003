SELECT DISTINCT price, replace(replace(replace(replace(replace(price, '$', ''), '֏', ''), '₽', ''), '€', ''), ',', '') AS clean
FROM raw_items WHERE price IS NOT NULL
