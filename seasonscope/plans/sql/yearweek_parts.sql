WITH v AS (SELECT DISTINCT yearweek FROM weekly_sales),
p AS (SELECT yearweek, substr(yearweek, 1, 4) AS year, substr(yearweek, 5, 2) AS week FROM v)
SELECT yearweek, year, week,
       CASE WHEN regexp_full_match(year, '[0-9]+') THEN CAST(year AS INTEGER) END AS year_no,
       CASE WHEN regexp_full_match(week, '[0-9]+') THEN CAST(week AS INTEGER) END AS week_no,
       coalesce(regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(week AS INTEGER) <= 52, false) AS valid
FROM p
