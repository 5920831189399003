SELECT cat_name, coalesce(bool_or(contains(price, 'daily') OR contains(price, 'monthly')), false) AS rental
FROM raw_items GROUP BY cat_name
