WITH kept AS (
  SELECT regionid, product, yearweek, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}') AND CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
), trend AS (
  SELECT *, avg(qty) OVER (PARTITION BY regionid, product ORDER BY yearweek, qty NULLS FIRST
                           ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM kept WHERE n >= 17
), votes AS (
  SELECT product, productgroup, row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, productgroup) AS k
  FROM promo_item_sales GROUP BY 1, 2
), groups AS (SELECT product, productgroup FROM votes WHERE k = 1),
donors AS (
  SELECT t.regionid, t.product, g.productgroup, substr(yearweek, 5, 2) AS week,
         avg(CASE WHEN ma = 0 AND qty IS NOT NULL THEN 1.0 ELSE qty / ma END) AS ratio
  FROM trend t LEFT JOIN groups g ON t.product = g.product GROUP BY ALL
), own AS (
  SELECT productgroup, week, median(ratio) AS m, count(ratio) AS n FROM donors
  WHERE productgroup IS NOT NULL AND ratio IS NOT NULL GROUP BY ALL
), every AS (SELECT week, median(ratio) AS m, count(ratio) AS n FROM donors WHERE ratio IS NOT NULL GROUP BY ALL),
short AS (SELECT DISTINCT regionid, product FROM kept WHERE n < 17),
weeks AS (SELECT printf('%02d', w) AS week FROM range(1, 53) r(w))
SELECT s.regionid, s.product, w.week, g.productgroup,
       coalesce(o.m, e.m) AS avg_ratio, coalesce(o.n, e.n, 0) AS n_donors
FROM short s CROSS JOIN weeks w
LEFT JOIN groups g ON s.product = g.product
LEFT JOIN own o ON g.productgroup = o.productgroup AND w.week = o.week
LEFT JOIN every e ON w.week = e.week
