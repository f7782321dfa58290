SELECT * FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2015
