SELECT regionid, product, yearweek, qty, CAST(CAST(qty AS DECIMAL(28, 10)) * 1.2 AS DOUBLE) AS qty_new
FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}')
  AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2016
  AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <> 52
  AND product IN ('P000001', 'P000002')
