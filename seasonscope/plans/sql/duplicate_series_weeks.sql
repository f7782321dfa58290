SELECT regionid, product, yearweek, count(*) AS n_rows, count(DISTINCT qty) AS n_qty,
       min(qty) AS min_qty, max(qty) AS max_qty
FROM weekly_sales GROUP BY regionid, product, yearweek HAVING count(*) >= 2
