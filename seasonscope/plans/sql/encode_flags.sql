SELECT item, yearweek, promotion, holiday,
       CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode,
       CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode
FROM promo_item_sales
