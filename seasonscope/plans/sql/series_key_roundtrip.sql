WITH p AS (SELECT DISTINCT regionid, product FROM weekly_sales),
k AS (SELECT regionid, product, regionid || '_' || product AS keycol FROM p),
s AS (SELECT *, string_split(keycol, '_')[1] AS key_region, string_split(keycol, '_')[2] AS key_product FROM k)
SELECT regionid, product, keycol, key_region, key_product,
       coalesce(key_region = regionid AND key_product = product, false) AS intact
FROM s
