WITH named AS (SELECT *, coalesce(products_name, '') AS name FROM shop_products)
SELECT left(name, list_max(list_filter(range(41), lambda n: strlen(left(name, n)) <= 40)))
        AS printed_name,
    count(DISTINCT products_id) AS n_products, min(products_id) AS first_product,
    count(*) AS n_lines, count(DISTINCT trunc(coalesce(products_tax, 0))) AS n_rates
FROM named
WHERE products_id IS NOT NULL
GROUP BY printed_name
HAVING n_products > 1
