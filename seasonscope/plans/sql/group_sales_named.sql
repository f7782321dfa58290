SELECT s.regionid, s.productgroup, g.productname, s.yearweek, s.qty
FROM group_sales_raw s LEFT JOIN group_master g ON s.productgroup = g.productid
