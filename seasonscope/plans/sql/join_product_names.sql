SELECT s.regionid || '_' || s.product AS keycol, s.regionid AS accountid, s.product, s.yearweek, s.qty,
       p.product_name
FROM weekly_sales s LEFT JOIN product_master p ON s.product = p.product_id
