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
), sd AS (
  SELECT *, stddev_samp(ma) OVER (PARTITION BY regionid, product ORDER BY pos
                                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS sd_raw
  FROM t WHERE n >= 17
), band AS (
  SELECT *, CASE WHEN pos >= 2 THEN CAST(floor(sd_raw + 0.5) AS DOUBLE) ELSE sd_raw END AS stdev_ma FROM sd
), lim AS (
  SELECT *, ma + stdev_ma AS maxvalue, ma - stdev_ma AS minvalue FROM band
), clamp AS (
  SELECT *, CASE WHEN qty >= maxvalue THEN maxvalue WHEN qty <= minvalue THEN minvalue ELSE qty END AS refined_qty
  FROM lim
)
SELECT regionid, product, pos, yearweek, qty, maxvalue, minvalue, refined_qty FROM clamp
