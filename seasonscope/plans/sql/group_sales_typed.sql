SELECT regionid, productgroup, yearweek,
       CASE WHEN trim(qty) = '' THEN NULL ELSE CAST(trim(qty) AS DOUBLE) END AS qty
FROM group_sales_raw
WHERE qty IS NULL OR trim(qty) = ''
   OR regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
