SELECT * FROM weekly_sales
WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <> 52
