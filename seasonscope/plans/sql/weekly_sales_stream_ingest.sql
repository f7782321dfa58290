SELECT regionid, product, yearweek, qty FROM weekly_sales
WHERE product IS NOT NULL AND qty IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
  AND CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND 53
