WITH ids AS (SELECT DISTINCT product_id FROM product_master WHERE product_id IS NOT NULL),
strange AS (
  SELECT DISTINCT product FROM weekly_sales
  WHERE product IS NOT NULL AND product NOT IN (SELECT product_id FROM ids)
), distances AS (
  SELECT product, product_id, levenshtein(lower(product), lower(product_id)) AS d FROM strange, ids
), nearest AS (
  SELECT product, count(*) AS n, min(product_id) AS product_id
  FROM (SELECT *, min(d) OVER (PARTITION BY product) AS least FROM distances)
  WHERE d = least AND d <= 2 GROUP BY product
)
SELECT s.regionid, CASE WHEN n = 1 THEN x.product_id ELSE s.product END AS product, s.yearweek, s.qty,
       s.product AS product_sold,
       CASE WHEN i.product_id IS NOT NULL THEN 'known' WHEN n = 1 THEN 'repaired'
            WHEN n > 1 THEN 'unclear' ELSE 'unknown' END AS status
FROM weekly_sales s
LEFT JOIN ids i ON s.product = i.product_id
LEFT JOIN nearest x ON s.product = x.product
