WITH f AS (
  SELECT item, yearweek, qty, pro_percent,
         CASE WHEN regexp_full_match(trim(week), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(week) AS DOUBLE) END AS week_no,
         CASE WHEN holiday = 'Y' THEN 1.0 ELSE 0.0 END AS holidaycode
  FROM promo_item_sales WHERE yearweek BETWEEN '201501' AND '201652'
)
SELECT item, yearweek, qty, [week_no, pro_percent, holidaycode] AS features
FROM f WHERE week_no IS NOT NULL AND pro_percent IS NOT NULL
