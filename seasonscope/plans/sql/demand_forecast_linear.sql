WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(trim(week), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(week) AS DOUBLE) END AS x1,
         pro_percent AS x2, CASE WHEN holiday = 'Y' THEN 1.0 ELSE 0.0 END AS x3, qty AS y
  FROM promo_item_sales WHERE yearweek BETWEEN '201501' AND '201652'
), u AS (
  SELECT * FROM f WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL
), tr AS (
  SELECT * FROM u WHERE yearweek <= '201630'
), m AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my FROM tr
), c AS (
  SELECT sum((x1 - m1) * (x1 - m1)) AS a11, sum((x1 - m1) * (x2 - m2)) AS a12,
         sum((x1 - m1) * (x3 - m3)) AS a13, sum((x2 - m2) * (x2 - m2)) AS a22,
         sum((x2 - m2) * (x3 - m3)) AS a23, sum((x3 - m3) * (x3 - m3)) AS a33,
         sum((x1 - m1) * (y - my)) AS b1, sum((x2 - m2) * (y - my)) AS b2,
         sum((x3 - m3) * (y - my)) AS b3,
         any_value(m1) AS m1, any_value(m2) AS m2, any_value(m3) AS m3, any_value(my) AS my
  FROM tr, m
), d AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
            + a13 * (a12 * a23 - a22 * a13) AS det FROM c
), w AS (
  SELECT *,
    (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det AS w1,
    (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det AS w2,
    (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det AS w3
  FROM d
), coef AS (
  SELECT w1, w2, w3, my - w1 * m1 - w2 * m2 - w3 * m3 AS w0 FROM w
), scored AS (
  SELECT u.*, w0 + w1 * x1 + w2 * x2 + w3 * x3 AS prediction FROM u, coef WHERE u.yearweek > '201630'
)
SELECT 'REAL-QTY' AS measure, productgroup, product, item, yearweek, y AS sales FROM scored
UNION ALL
SELECT 'PREDICTION-QTY', productgroup, product, item, yearweek, prediction FROM scored
