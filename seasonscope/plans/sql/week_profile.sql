SELECT regionid, product, substr(yearweek, 5, 2) AS week, count(*) AS n_rows, avg(qty) AS avg_qty
FROM weekly_sales WHERE regexp_full_match(yearweek, '[0-9]{6}')
GROUP BY 1, 2, 3
