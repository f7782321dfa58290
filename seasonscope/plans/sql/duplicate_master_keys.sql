SELECT master, id, count(*) AS n_rows, count(DISTINCT name) AS n_names FROM (
  SELECT 'product_master' AS master, product_id AS id, product_name AS name FROM product_master
  UNION ALL SELECT 'group_master', productid, productname FROM group_master
  UNION ALL SELECT 'region_master', regionid, regionname FROM region_master
) GROUP BY master, id HAVING count(*) >= 2
