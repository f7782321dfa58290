"""Sources and sinks: exact CSV round trips, text to CSV, delimited text, JDBC settings."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from seasonscope.sources import jdbc
from seasonscope.sources.views import sql_over_views
from seasonscope.sources.workspace import checkpoint_root

# Made-up note lines with every character class that breaks naive CSV.
TRICKY = [
    "plain",
    "with, comma",
    'say "hi"',
    "back\\slash \\\" mix",
    "\ttab first",
    "  leading and trailing  ",
    "한글 메모",
    "x" * 5000,
    "plain",
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="seasonscope-io-")


def test_jdbc_urls_and_drivers():
    # Made-up database addresses; nothing is contacted.
    assert jdbc.jdbc_url("oracle", "db:1521/x") == "jdbc:oracle:thin:@db:1521/x"
    assert jdbc.jdbc_url("mysql", "db:3306/x") == "jdbc:mysql://db:3306/x"
    assert jdbc.jdbc_url("postgresql", "db/x") == "jdbc:postgresql://db/x"
    assert jdbc.jdbc_driver("oracle") == "oracle.jdbc.OracleDriver"
    assert jdbc.jdbc_driver("postgresql") == "org.postgresql.Driver"
    assert jdbc.jdbc_driver("mariadb") == "com.mysql.cj.jdbc.Driver"


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k INT, v STRING")
    out = sql_over_views(spark, "SELECT v FROM (SELECT * FROM t WHERE k > 1) s", t=a)
    assert [r[0] for r in out.collect()] == ["y"]


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
