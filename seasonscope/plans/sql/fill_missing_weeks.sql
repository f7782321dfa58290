WITH valid AS (
  SELECT regionid, product, yearweek, qty FROM weekly_sales
  WHERE product IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
    AND CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND 53
), calendar AS (
  -- every week is known by its Thursday
  SELECT k, printf('%04d%02d', isoyear(d), weekofyear(d)) AS yearweek
  FROM (SELECT k, DATE '2010-01-07' + CAST(7 * k AS INTEGER) AS d FROM range(0, 1000) r(k))
), clean AS (
  SELECT regionid, product, k, min(qty) AS qty FROM valid JOIN calendar USING (yearweek)
  GROUP BY ALL HAVING min(qty) = max(qty)
), nexts AS (
  SELECT *, lead(k) OVER w AS next_k, lead(qty) OVER w AS next_qty FROM clean
  WINDOW w AS (PARTITION BY regionid, product ORDER BY k)
)
SELECT n.regionid, n.product, c.yearweek,
       CASE WHEN c.k = n.k THEN n.qty ELSE n.qty + (next_qty - n.qty) * (c.k - n.k) / (next_k - n.k) END AS qty,
       c.k > n.k AS filled
FROM nexts n JOIN calendar c ON c.k >= n.k AND c.k < coalesce(next_k, n.k + 1)
