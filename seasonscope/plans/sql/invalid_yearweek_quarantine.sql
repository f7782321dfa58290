SELECT * FROM (
  SELECT regionid, product, yearweek, qty,
         CASE WHEN yearweek IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(yearweek, '[0-9]{6}') THEN 'malformed'
              WHEN CAST(substr(yearweek, 5, 2) AS INTEGER) > 52 THEN 'week_out_of_range' END AS reason
  FROM weekly_sales
) WHERE reason IS NOT NULL
