WITH r AS (
  SELECT s.item, qty, coalesce(promotion = 'Y', false) AS promoted,
         qty * (price - price * CASE WHEN pro_percent > 1 THEN pro_percent / 100 ELSE pro_percent END) AS revenue
  FROM promo_item_sales s LEFT JOIN item_prices p ON s.item = p.item
  WHERE qty IS NOT NULL AND pro_percent IS NOT NULL
), m AS (
  SELECT item, count(*) FILTER (promoted) AS promo_rows, count(*) FILTER (NOT promoted) AS plain_rows,
         avg(qty) FILTER (promoted) AS promo_qty, avg(qty) FILTER (NOT promoted) AS plain_qty,
         avg(revenue) FILTER (promoted) AS promo_revenue, avg(revenue) FILTER (NOT promoted) AS plain_revenue
  FROM r GROUP BY item
)
SELECT *, promo_rows * (promo_revenue - plain_revenue) AS revenue_gain FROM m
