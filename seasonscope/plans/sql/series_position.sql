SELECT regionid, product, yearweek, qty,
       row_number() OVER (PARTITION BY regionid, product
                          ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST) - 1 AS pos
FROM weekly_sales
