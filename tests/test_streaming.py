"""Streams over arriving sales files: results equal the batch results, and a
restart after more files arrive neither loses nor repeats rows."""

import os
import tempfile

from pyspark.sql import functions as F

from seasonscope.operators import aggregates as agg
from seasonscope.sources.tables import read_table
from seasonscope.streaming.ingest import ingest_sales_files, valid_sales_row
from seasonscope.streaming.series_stats import running_series_stats
from tests.compare import assert_same_rows


def _parts(spark, data_root):
    sales = read_table(spark, os.path.join(data_root, "odd"), "weekly_sales")
    sales = sales.where(F.col("regionid").isin("A0000000", "A0000001", "a0000001") | F.col("product").isNull())
    first = sales.where("yearweek < '2016' OR yearweek IS NULL")
    second = sales.where("yearweek >= '2016'")
    return sales, first, second


def test_ingest_survives_restart(spark, data_root):
    sales, first, second = _parts(spark, data_root)
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    first.write.mode("overwrite").parquet(os.path.join(src, "part1"))
    run = ingest_sales_files(spark, os.path.join(src, "*"), root)
    assert run.clean().count() == first.where(valid_sales_row()).count()
    second.write.mode("overwrite").parquet(os.path.join(src, "part2"))
    run = ingest_sales_files(spark, os.path.join(src, "*"), root)
    again = ingest_sales_files(spark, os.path.join(src, "*"), root)
    assert_same_rows(again.clean().collect(), sales.where(valid_sales_row()).collect())
    assert_same_rows(run.quarantine().collect(), sales.where(~valid_sales_row()).collect())


def test_running_stats_equal_batch_stats(spark, data_root):
    sales, first, second = _parts(spark, data_root)
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    first.write.mode("overwrite").parquet(os.path.join(src, "part1"))
    running_series_stats(spark, os.path.join(src, "*"), root)
    second.write.mode("overwrite").parquet(os.path.join(src, "part2"))
    result = running_series_stats(spark, os.path.join(src, "*"), root)
    assert_same_rows(result.collect(), agg.series_stats(sales).collect())


def test_continuous_ingest_picks_up_new_files(spark, data_root):
    sales, first, second = _parts(spark, data_root)
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    first.write.mode("overwrite").parquet(os.path.join(src, "part1"))
    query, run = ingest_sales_files(spark, os.path.join(src, "*"), root, wait=False, interval="1 second")
    try:
        query.processAllAvailable()
        second.write.mode("overwrite").parquet(os.path.join(src, "part2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(run.clean().collect(), sales.where(valid_sales_row()).collect())
