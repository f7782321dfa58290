SELECT * FROM promo_item_sales WHERE yearweek BETWEEN '201501' AND '201652'
