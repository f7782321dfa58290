WITH kept AS (
  SELECT regionid, product, yearweek, qty FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
), t AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
         row_number() OVER w - 1 AS pos,
         (avg(qty) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
          + avg(qty) OVER (w ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING)) / 2 AS ma
  FROM kept
  WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST)
)
SELECT regionid, product, pos, yearweek, qty, ma FROM t WHERE pos >= 2 AND pos <= n - 3
