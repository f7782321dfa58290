WITH s AS (
  SELECT regionid, product,
         sum(CAST(CAST(CAST(qty AS VARCHAR) AS DECIMAL(30, 12)) * 1000000000000 AS HUGEINT)) AS t,
         count(qty) AS n
  FROM weekly_sales GROUP BY regionid, product
), f AS (
  SELECT *, 2 * t + n * 1000000000000 AS a, 2 * n * 1000000000000 AS b FROM s
)
SELECT regionid, product,
       CAST(CASE WHEN n > 0 THEN (a - (((a % b) + b) % b)) // b END AS BIGINT) AS avg_qty
FROM f
