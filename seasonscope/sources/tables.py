"""Named tables stored as Parquet under one folder (local path or cluster URI).

Tables are read with their declared schemas, so column pruning and predicate
pushdown reach the Parquet scan and a drifted source fails loudly.  Results
are written with ``mode("overwrite")``: Spark's commit protocol publishes the
new files only when the job succeeds, so a rerun after a failure replaces the
whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonscope.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a named table with its declared schema (or ``schema``)."""
    ddl = schema or TABLES.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a result table as Parquet, replacing it by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str | None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the stored rows; without a path, return ``df``."""
    if path is None:
        return df
    write_table(df, path, mode)
    return spark.read.parquet(path)
