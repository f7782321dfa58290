SELECT CAST(row_number() OVER (ORDER BY qty DESC NULLS LAST, item, yearweek, regionid NULLS FIRST,
                               promotion NULLS FIRST, pro_percent NULLS FIRST) AS INTEGER) AS rank,
       regionid, item, yearweek, qty, promotion, pro_percent
FROM promo_item_sales
ORDER BY qty DESC NULLS LAST, item, yearweek, regionid NULLS FIRST, promotion NULLS FIRST, pro_percent NULLS FIRST
LIMIT 20
