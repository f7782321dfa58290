"""Database tables over JDBC.

The caller supplies the address and credentials.  Reads can be split into
parallel range partitions on a numeric column or into explicit predicates;
without either, Spark reads a JDBC table in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# JDBC driver classes by dialect; any other dialect uses the MySQL driver.
DRIVERS: Mapping[str, str] = {
    "oracle": "oracle.jdbc.OracleDriver",
    "postgresql": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
}


def jdbc_url(dialect: str, address: str) -> str:
    """``jdbc:oracle:thin:@<address>`` for Oracle, ``jdbc:<dialect>://<address>`` otherwise."""
    if dialect.lower() == "oracle":
        return f"jdbc:oracle:thin:@{address}"
    return f"jdbc:{dialect.lower()}://{address}"


def jdbc_driver(dialect: str) -> str:
    """The driver class for a dialect: Oracle, PostgreSQL, otherwise MySQL."""
    return DRIVERS.get(dialect.lower(), DRIVERS["mysql"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    view: str | None = None,
) -> DataFrame:
    """Load a database table, optionally in parallel, and optionally name it as a view.

    ``predicates`` gives one partition per WHERE clause; they must cover every
    row exactly once.  ``partition_column`` with bounds gives
    ``num_partitions`` range partitions (the bounds only set the stride, no
    row is filtered).
    """
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    view: str | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range partitions on a
    numeric ``column``, with bounds taken from the table itself.

    One small query fetches the column's minimum and maximum; the partitioned
    read then covers every row exactly once (rows whose column is NULL go to
    the first partition), whatever the number of partitions.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, bounds_query, properties=props).collect()[0]
    if row["lo"] is None:
        return read_jdbc(spark, url, table, props, view=view)
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    return read_jdbc(
        spark,
        url,
        table,
        props,
        partition_column=column,
        lower_bound=lo,
        upper_bound=hi,
        num_partitions=max(1, min(num_partitions, hi - lo)),
        view=view,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Replace (or append to) a database table."""
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
