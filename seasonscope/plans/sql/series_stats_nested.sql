WITH st AS (
  SELECT regionid, product, count(*) AS size, avg(qty) AS average, stddev_samp(qty) AS stddev
  FROM weekly_sales GROUP BY regionid, product
)
SELECT st.regionid, st.product,
       list({'key': st.regionid || '_' || st.product, 'size': st.size,
             'average': st.average, 'stddev': st.stddev}) AS stats
FROM st JOIN weekly_sales s ON s.regionid IS NOT DISTINCT FROM st.regionid
                         AND s.product IS NOT DISTINCT FROM st.product
GROUP BY st.regionid, st.product
