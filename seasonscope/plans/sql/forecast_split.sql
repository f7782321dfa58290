SELECT regionid, productgroup, product, item, yearweek,
       CASE WHEN regexp_full_match(trim(week, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(week, E' \t\n\r\f\x0B') AS DOUBLE) END AS week,
       qty, pro_percent,
       CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode,
       CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode,
       CASE WHEN yearweek <= '201630' THEN 'train' ELSE 'test' END AS split
FROM promo_item_sales WHERE yearweek BETWEEN '201501' AND '201652'
