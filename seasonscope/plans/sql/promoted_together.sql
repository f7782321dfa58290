WITH RECURSIVE b AS (
  SELECT DISTINCT regionid, yearweek, product FROM promo_item_sales WHERE promotion = 'Y' AND yearweek IS NOT NULL
), total AS (SELECT count(DISTINCT (regionid, yearweek)) AS n FROM b),
single AS (SELECT product, count(*) / (SELECT n FROM total) AS s FROM b GROUP BY 1),
subsets AS (
  SELECT regionid, yearweek, [product] AS products, product AS newest, s FROM b JOIN single USING (product)
  UNION ALL
  SELECT t.regionid, t.yearweek, list_append(t.products, b.product), b.product, t.s * x.s
  FROM subsets t JOIN b ON t.regionid = b.regionid AND t.yearweek = b.yearweek AND b.product > t.newest
  JOIN single x ON x.product = b.product
)
SELECT products, count(*) AS n_baskets, count(*) / any_value(n) AS support, count(*) / any_value(n) / any_value(s) AS lift
FROM subsets, total WHERE len(products) > 1
GROUP BY products HAVING count(*) >= 0.0002 * any_value(n)
