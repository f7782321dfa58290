SELECT s.regionid || '_' || s.product AS keycol, s.yearweek, s.qty AS org_qty,
       CASE WHEN s.qty > 700000 THEN 700000.0 ELSE s.qty END AS new_qty
FROM weekly_sales s LEFT JOIN product_master p ON s.product = p.product_id
WHERE regexp_full_match(s.yearweek, '[0-9]{6}') AND TRY_CAST(substr(s.yearweek, 5, 2) AS INTEGER) <= 52
