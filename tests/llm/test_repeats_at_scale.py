"""Finding repeated hashes keeps its precision as the number of hashes grows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonscope.llm import bloom, exact, near


@pytest.mark.parametrize("factor", [1, 5])
def test_few_single_hashes_are_named(spark, monkeypatch, factor):
    # A thousandth of the real limit: factor 5 stands for a billion hashes, of which a fortieth repeat.
    monkeypatch.setattr(bloom, "SEEN_HASHES", 1 << 13)
    monkeypatch.setattr(bloom, "MAX_BITS", bloom.MAX_BITS >> 10)
    single = 190_000 * factor
    rows = spark.range(single).unionByName(spark.range(single, single + 5_000 * factor).withColumn("id", F.col("id")))
    rows = rows.unionByName(spark.range(single, single + 5_000 * factor))
    hashes = rows.select(F.xxhash64("id").alias("hash")).repartition(4).mapInArrow(bloom.merge_repeats, "hash long, more boolean")
    found = bloom.repeated_hashes(hashes, 200_000 * factor)
    named = found.may_repeat(np.array([r[0] for r in spark.range(single + 5_000 * factor).select(F.xxhash64("id")).collect()]))
    assert named[single:].all()
    assert named[:single].mean() < 0.02


def test_a_very_common_text_is_split_in_the_join(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 30_000, "same").otherwise(F.concat(F.lit("t"), F.col("id") / 2)).alias("text")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        groups = exact.copy_groups(docs)
        assert groups.where("group_size = 30000").count() == 30_000
        rows = groups.where("keep_id = 0")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def boilerplate(spark, n):
    """Made-up documents with 70 shared words and 90 words of their own."""
    common = " ".join(f"common{k}" for k in range(70))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(90)), lambda k: F.xxhash64("id", k).cast("string")), " ")
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit(common + " "), own).alias("text"))


def test_shared_boilerplate_makes_no_candidates(spark):
    signed = boilerplate(spark, 1500).repartition(4).mapInArrow(
        near._sign, "rep long, n_shingles long, shingles binary, buckets array<long>, packed binary"
    )
    buckets = signed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    assert buckets.where("count > 1").agg(F.sum("count")).first()[0] > 500  # they do share buckets
    assert near._candidates(signed).count() < 15
