"""Incremental ingestion of weekly sales files.

Each micro-batch of newly arrived files is validated once: valid rows are
appended to the clean table and the others to the quarantine table.  Batch
``k`` is written to its own ``batch_id=k`` folder with overwrite, so a batch
replayed after a restart (the checkpoint records exactly which files it
holds) replaces its own output instead of adding a second copy, and a
committed batch is never replayed.  No row is lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.functions import is_six_digits, week_number
from seasonscope.schemas import WEEKLY_SALES


#: Most files of one micro-batch, so that a long backlog is taken in parts.
FILES_PER_BATCH = 1000


def valid_sales_row() -> Column:
    """A row is valid with a product, a quantity and a six-digit year-week
    whose week is 01 to 53."""
    wk = week_number("yearweek")
    return F.coalesce(
        F.col("product").isNotNull()
        & F.col("qty").isNotNull()
        & is_six_digits("yearweek")
        & wk.between(1, 53),
        F.lit(False),
    )


@dataclass
class IngestRun:
    """Locations of an ingestion run's tables."""

    spark: SparkSession
    root: str

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def _read(self, path: str) -> DataFrame:
        try:
            df = self.spark.read.schema(WEEKLY_SALES + ", batch_id BIGINT").parquet(path)
        except Exception as err:  # no batch has been committed yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], WEEKLY_SALES)
        return df.drop("batch_id")

    def clean(self) -> DataFrame:
        """All valid rows ingested so far."""
        return self._read(self.clean_path)

    def quarantine(self) -> DataFrame:
        """All invalid rows ingested so far."""
        return self._read(self.quarantine_path)


def _batch_writer(run: IngestRun):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("__valid", valid_sales_row()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for path, keep in ((run.clean_path, True), (run.quarantine_path, False)):
                rows = tagged.where(F.col("__valid") == F.lit(keep)).drop("__valid")
                rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            tagged.unpersist()

    return write_batch


def ingest_sales_files(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    wait: bool = True,
    interval: str | None = None,
):
    """Start (or resume, with the same ``root``) ingestion of the sales files
    under ``source`` (a folder or a file pattern).

    By default every file available now is processed and the ``IngestRun`` is
    returned once the stream stops.  With ``interval`` (such as
    ``"1 minute"``) the stream keeps running and picks up new files on that
    schedule; with ``wait=False`` the running ``StreamingQuery`` is returned
    together with the run.
    """
    run = IngestRun(spark, root.rstrip("/"))
    reader = spark.readStream.schema(WEEKLY_SALES).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(_batch_writer(run))
        .option("checkpointLocation", run.checkpoint_path)
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if not wait:
        return query, run
    query.awaitTermination()
    return run
