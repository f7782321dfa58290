"""Intermediate tables of the corpus operators.

Each is written once to a fresh folder in the shared checkpoint directory and
read back, which cuts the lineage, survives lost executors, and tells Spark
the table's true size: a small one is then broadcast in joins under
``spark.sql.autoBroadcastJoinThreshold``, a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seasonscope.sources.workspace import fresh_folder

#: A word is a run of characters other than the space and 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return the stored rows."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
