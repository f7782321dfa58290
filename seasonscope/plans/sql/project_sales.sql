SELECT regionid || '_' || product AS keycol, regionid AS accountid, product, yearweek, qty,
       'test' AS productname
FROM weekly_sales
