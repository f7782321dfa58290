"""seasonscope: weekly sales seasonality and demand forecasting on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and the jobs
built from them:

* ``functions``  column expressions (year-week parts, rounding rules, ratios,
  text-to-number parsing, flags and series keys);
* ``operators``  cleaning, filters, joins, aggregates, series windows,
  reports and forecasting models;
* ``sources``    readers and writers (tables, JDBC, CSV, text, SQL views);
* ``plans``      end-to-end jobs that read named tables from a folder;
* ``streaming``  incremental ingestion and running series statistics.

Every operator is expressed with the DataFrame API, window functions or
MLlib, so Catalyst plans it and the same code runs on one machine or a
cluster.
"""

__version__ = "0.1.0"
