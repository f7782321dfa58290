"""Running per-series statistics over arriving weekly sales files.

A streaming aggregation keeps count, mean and sample deviation per series
in Spark's checkpointed state store, so each file is read once and a restart
resumes from the last committed batch without counting a row twice.  Every
batch writes the complete, current result into one of two folders in turn, so
readers always find the last one whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.schemas import WEEKLY_SALES
from seasonscope.streaming.ingest import FILES_PER_BATCH

STATS = "regionid STRING, product STRING, size BIGINT, average DOUBLE, stddev DOUBLE"


def series_stats_query(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: ``size``, ``average`` and ``stddev`` per series."""
    return stream.groupBy("regionid", "product").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("qty").alias("average"),
        F.stddev_samp("qty").alias("stddev"),
    )


def current_stats(spark: SparkSession, root: str) -> DataFrame:
    """The statistics after the last finished batch of the stream under ``root``."""
    try:
        batches = spark.read.schema(f"{STATS}, batch BIGINT, turn INT").parquet(f"{root.rstrip('/')}/result")
    except Exception as err:  # nothing has arrived yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], STATS)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(last)).drop("batch", "turn")


def running_series_stats(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    interval: str | None = None,
):
    """Keep the per-series statistics of the sales files under ``source``
    current under ``root``, resuming from the checkpoint there.

    By default every file available now is processed and the statistics are
    returned.  With ``interval`` (such as ``"1 minute"``) the stream keeps
    running and the running ``StreamingQuery`` is returned; ``current_stats``
    then reads the latest result.
    """
    root = root.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        stats.write.mode("overwrite").parquet(f"{root}/result/turn={batch_id % 2}")

    reader = spark.readStream.schema(WEEKLY_SALES).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        series_stats_query(reader.parquet(source))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return current_stats(spark, root)
