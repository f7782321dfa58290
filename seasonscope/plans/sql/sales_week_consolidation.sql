SELECT regionid, product, yearweek, max(qty) AS qty
FROM weekly_sales
WHERE product IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
  AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND 53
GROUP BY 1, 2, 3 HAVING count(DISTINCT qty) <= 1
