WITH kept AS (
  SELECT regionid, product, yearweek, qty FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
), t AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
         row_number() OVER (PARTITION BY regionid, product
                            ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST) - 1 AS pos,
         avg(qty) OVER (PARTITION BY regionid, product
                        ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST
                        ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM kept
)
SELECT regionid, product, pos, yearweek, qty, ma FROM t WHERE n >= 17
