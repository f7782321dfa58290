WITH yearly AS (
  SELECT regionid, CAST(substr(yearweek, 1, 4) AS INTEGER) AS y, sum(qty) AS qty
  FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}')
    AND CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND 52
    AND qty > 700000 IS NOT TRUE
  GROUP BY 1, 2
)
SELECT a.regionid, r.regionname, printf('%04d', a.y) AS year, a.qty, b.qty AS last_qty,
       CASE WHEN b.qty <> 0 THEN a.qty / b.qty - 1 END AS growth
FROM yearly a
LEFT JOIN yearly b ON a.regionid = b.regionid AND a.y = b.y + 1
LEFT JOIN region_master r ON a.regionid = r.regionid
