SELECT * FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}')
  AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2015
  AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
  AND product IN ('P000001', 'P000002', 'OLD_P_0007')
