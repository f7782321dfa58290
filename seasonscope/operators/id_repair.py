"""Match mistyped ids to the ids of a master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters to insert, delete or replace.
MOST_EDITS = 2


def _one_less(text: Column) -> Column:
    """The text without each one of its characters."""
    positions = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda p: F.concat(F.substr(text, F.lit(1), p - 1), F.substr(text, p + 1)))


def shortened(text: Column) -> Column:
    """The text and all texts that are one or two characters shorter.

    Two texts at most two edits apart always share one of these.
    """
    one = _one_less(text)
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _one_less))))


def match_ids(used: DataFrame, listed: DataFrame) -> DataFrame:
    """How each distinct id of ``used`` (column ``id``) relates to those ``listed``.

    Returns ``id, match, status``.  ``known``: listed exactly.  ``repaired``: one
    listed id alone is nearest and at most two edits away, letter case aside;
    ``match`` is that id.  ``unclear``: several are equally near.  ``unknown``:
    none is that near.

    Only ids that share a shortened form are compared.  Longer ones than any
    listed id could match are not shortened at all, so a stray long text costs
    nothing.
    """
    listed = listed.select("id").where("id IS NOT NULL").distinct()
    used = used.select("id").where("id IS NOT NULL").distinct()
    known = used.join(listed, "id", "left_semi").select("id", F.col("id").alias("match"), F.lit("known").alias("status"))
    strange = used.join(listed, "id", "left_anti")
    longest = listed.agg(F.max(F.length(F.lower("id")))).first()[0] or 0

    def forms(ids: DataFrame, name: str) -> DataFrame:
        short = ids.select(F.col("id").alias(name), F.lower("id").alias("lower")).where(F.length("lower") <= longest + MOST_EDITS)
        return short.select(name, F.explode(shortened(F.col("lower"))).alias("form"))

    pairs = forms(strange, "id").join(forms(listed, "match"), "form").select("id", "match").distinct()
    distance = F.levenshtein(F.lower("id"), F.lower("match"), MOST_EDITS)
    nearest = (
        pairs.withColumn("distance", distance)
        .where("distance >= 0")
        .groupBy("id", "distance")
        .agg(F.count(F.lit(1)).alias("n"), F.min("match").alias("match"))
        .groupBy("id")
        .agg(F.min_by(F.struct("n", "match"), "distance").alias("best"))
    )
    only = F.col("best.n") == 1
    judged = strange.join(nearest, "id", "left").select(
        "id",
        F.when(only, F.col("best.match")).alias("match"),
        F.when(only, "repaired").when(F.col("best").isNotNull(), "unclear").otherwise("unknown").alias("status"),
    )
    return known.unionByName(judged)


def apply_matches(rows: DataFrame, column: str, matches: DataFrame) -> DataFrame:
    """``rows`` with ``column`` repaired, its stored form in ``<column>_sold`` and
    the ``status`` of its id (``unknown`` for NULL).  Every row stays."""
    found = matches.select(F.col("id").alias("matched_id"), "match", "status")
    joined = rows.join(found, F.col(column) == F.col("matched_id"), "left")
    return joined.withColumns(
        {
            f"{column}_sold": F.col(column),
            column: F.coalesce("match", F.col(column)),
            "status": F.coalesce("status", F.lit("unknown")),
        }
    ).drop("matched_id", "match")
