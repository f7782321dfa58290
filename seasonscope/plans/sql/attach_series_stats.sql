SELECT regionid, product, yearweek, qty,
       count(*) OVER w AS size, avg(qty) OVER w AS average, stddev_samp(qty) OVER w AS stddev
FROM weekly_sales WINDOW w AS (PARTITION BY regionid, product)
