SELECT regionid || '_' || product AS key, regionid, product, yearweek, qty AS volume, 'test' AS product_name
FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
  AND product IN ('P000001', 'P000002')
