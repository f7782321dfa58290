SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS qty FROM weekly_sales
