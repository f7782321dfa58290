SELECT regionid, product, yearweek, CASE WHEN qty <= 0 THEN 1.0 ELSE qty END AS qty
FROM weekly_sales
