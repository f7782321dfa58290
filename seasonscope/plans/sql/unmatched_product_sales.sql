SELECT product, count(*) AS n_rows, sum(qty) AS total_qty
FROM weekly_sales s
WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id = s.product)
GROUP BY product
