SELECT regionid, product, count(*) AS size, avg(qty) AS average, stddev_samp(qty) AS stddev
FROM weekly_sales GROUP BY regionid, product
