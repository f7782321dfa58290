"""Connected components: right groups, in no more rounds and tasks than needed."""

import pytest
from pyspark.sql import functions as F

from seasonscope.llm import components


@pytest.fixture
def tables(spark, monkeypatch):
    """Partitions of every table stored, with 64 shuffle partitions that stay apart."""
    seen = []

    def stored(df, label, store=components.stored):
        seen.append((label, df.rdd.getNumPartitions()))
        return store(df, label)

    monkeypatch.setattr(components, "stored", stored)
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield seen
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_few_links_take_few_tasks(spark, tables):
    # Two chains, 0 to 20 and 100 to 105, and a ring of three.
    chains = spark.range(20).unionByName(spark.range(100, 105)).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = chains.unionByName(spark.createDataFrame([(200, 201), (201, 202), (202, 200)], "a long, b long"))
    found = dict(map(tuple, components.connected_components(links).collect()))
    expected = {n: 0 for n in range(1, 21)} | {n: 100 for n in range(101, 106)} | {201: 200, 202: 200}
    assert found == expected
    assert max(parts for _, parts in tables[1:]) <= components.LEAST_PARTS


def test_stars_take_no_round(spark, tables):
    stars = spark.range(1, 50).select((F.col("id") % 3).alias("a"), (F.col("id") + 10).alias("b"))
    found = components.connected_components(stars)
    assert {tuple(r) for r in found.collect()} == {(n + 10, n % 3) for n in range(1, 50)}
    assert len(tables) == 1
