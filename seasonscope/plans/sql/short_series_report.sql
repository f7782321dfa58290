SELECT regionid, product, count(*) AS n_rows, min(yearweek) AS first_yearweek, max(yearweek) AS last_yearweek
FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
GROUP BY regionid, product HAVING count(*) < 17
