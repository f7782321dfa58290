WITH s AS (
  SELECT *,
         sum(CAST(CAST(CAST(qty AS VARCHAR) AS DECIMAL(30, 12)) * 1000000000000 AS HUGEINT)) OVER w AS t,
         count(qty) OVER w AS n
  FROM weekly_sales WINDOW w AS (PARTITION BY regionid, product)
), f AS (
  SELECT *, 2 * t + n * 1000000000000 AS a, 2 * n * 1000000000000 AS b FROM s
), m AS (
  SELECT *, CAST(CASE WHEN n > 0 THEN (a - (((a % b) + b) % b)) // b END AS DOUBLE) AS avg_qty FROM f
)
SELECT regionid, product, yearweek, qty, avg_qty,
       CASE WHEN qty IS NULL OR avg_qty IS NULL OR avg_qty = 0 THEN NULL
            ELSE floor(100.0 * (qty / avg_qty) + 0.5) / 100.0 END AS ratio
FROM m
