"""Reports that an analyst writes as SQL over the sales and store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonscope.sources.views import sql_over_views

#: Each store's yearly sales, those of the year before, and the growth.
YEARLY_GROWTH = """
WITH yearly AS (
  SELECT regionid, substring(yearweek, 1, 4) AS year, sum(qty) AS qty
  FROM selloutTable
  WHERE length(yearweek) = 6 AND yearweek RLIKE '^[0-9]{6}'
    AND substring(yearweek, 5, 2) BETWEEN '01' AND '52'
    AND (qty IS NULL OR qty <= 700000)
  GROUP BY regionid, substring(yearweek, 1, 4)
), compared AS (
  SELECT *, max(qty) OVER (PARTITION BY regionid ORDER BY CAST(year AS INT)
                           RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS last_qty
  FROM yearly
)
SELECT c.regionid, m.regionname, c.year, c.qty, c.last_qty, c.qty / nullif(c.last_qty, 0) - 1 AS growth
FROM compared c LEFT JOIN mstTable m ON c.regionid = m.regionid
"""


def sales_sql_report(
    spark: SparkSession, sales: DataFrame, stores: DataFrame, query: str = YEARLY_GROWTH
) -> DataFrame:
    """What ``query`` selects, with the sales as ``selloutTable`` and the store
    names as ``mstTable``.  Spark plans the text like any other job, so its
    filters and columns reach the scans."""
    return sql_over_views(spark, query, selloutTable=sales, mstTable=stores)
