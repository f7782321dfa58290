SELECT regionid, product, count(*) AS size, avg(qty) AS average, stddev_samp(qty) AS stddev
FROM (
  SELECT regionid, product, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty
  FROM weekly_sales
  WHERE regionid = 'A0000003' AND product IN ('P000001', 'P000002')
    AND regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
) GROUP BY regionid, product
