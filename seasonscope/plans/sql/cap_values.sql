SELECT regionid, product, yearweek, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty
FROM weekly_sales
