WITH s AS (
  SELECT *, CAST(round(qty * 100) AS BIGINT) AS h,
         sum(CAST(round(qty * 100) AS BIGINT)) OVER w AS sh, count(qty) OVER w AS nh
  FROM weekly_sales WINDOW w AS (PARTITION BY regionid, product)
), a AS (
  SELECT *, CASE WHEN nh > 0 THEN sign(sh) * floor((2 * abs(sh) + nh) / (2 * nh)) END AS ah FROM s
)
SELECT regionid, product, yearweek, qty, ah / 100.0 AS avg_qty,
       CASE WHEN h IS NULL THEN NULL WHEN ah = 0 THEN 1.0
            ELSE sign(h) * sign(ah) * floor((200 * abs(h) + abs(ah)) / (2 * abs(ah))) / 100.0 END AS ratio
FROM a
