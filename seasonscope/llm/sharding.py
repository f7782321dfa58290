"""Divide documents into shards of near-equal bytes with a k-d tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.store import stored

#: Values of a dimension are told apart by this many bins, which bounds the
#: histogram of a tree node.
BINS = 4096
DIMENSIONS = ("by_source", "by_lang", "by_length")
#: Texts whose copies hold this part of a shard's bytes or more are placed
#: before the tree grows: at most 1 / HEAVY of them per shard.
HEAVY = 0.05
#: Heavy texts are divided rather than fill a shard by more than this part of it.
SLACK = 0.02


@dataclass
class Node:
    """Part of the space: its first shard, number of shards, and condition."""

    first: int
    shards: int
    inside: Column


@dataclass(frozen=True)
class Piece:
    """The copies of a text whose doc_id hashes into ``low`` to ``high``, of 0 to 1."""

    content: int
    low: float
    high: float
    placed: int


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 52).cast("int")


def place_heavy(heavy: list[tuple[int, int, int]], shards: int, most: float) -> list[Piece]:
    """Put ``(content, bytes, rows)``, largest first, where most room is left of ``most`` bytes a shard.

    Only a text whose copies fit nowhere is divided.  Its pieces leave half
    of the room, since hashes deal a few large rows unevenly.
    """
    room = [most] * shards
    pieces = []
    for content, size, rows in heavy:
        left = size
        while left > 0:
            shard = max(range(shards), key=room.__getitem__)
            whole = rows == 1 or left <= room[shard] + most * SLACK or room[shard] < most * SLACK
            part = left if whole else room[shard] / 2
            low = 1 - left / size
            left -= part
            pieces.append(Piece(content, low, 1 - left / size, shard))
            room[shard] -= part
    return pieces


def _positions(rows: DataFrame) -> dict[str, Column]:
    """Each dimension's bins as positions on one scale, in millionths of all bytes.

    Lengths ascend, sources and languages go from the fewest bytes to the most.  A bin lies in the
    middle of its own bytes, so the distance of two bins tells how much of the
    corpus lies between them, whatever the dimension.
    """
    along = _histograms(rows, [Node(0, 1, F.lit(True))], {d: F.col(d) for d in DIMENSIONS})[0]
    found = {}
    for dimension in DIMENSIONS:
        weights = along[dimension]
        order = sorted(weights) if dimension == "by_length" else sorted(weights, key=lambda b: (weights[b], b))
        places, before, total = [0] * BINS, 0, sum(weights.values())
        for b in order:
            places[b] = (2 * before + weights[b]) * 500_000 // total
            before += weights[b]
        # One constant, where an array of literals would be thousands of expressions.
        table = F.split(F.lit(" ".join(map(str, places))), " ").cast("array<int>")
        found[dimension] = F.element_at(table, F.col(dimension) + 1)
    return found


def _coordinates(docs: DataFrame, shards: int) -> tuple[DataFrame, list[float]]:
    """Slim rows with their coordinates, and the room that heavy texts leave in each shard.

    A text's copies all lie where its first document does.  Rows of heavy
    texts have their shard in ``placed``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
            _bin(F.col("source")).alias("by_source"),
            _bin(F.col("lang")).alias("by_lang"),
        ).withColumn("by_length", F.floor(F.log2("size") * 64).cast("int")),
        "sharding-rows",
    )
    where = F.struct("doc_id", "by_source", "by_lang")
    groups = stored(
        rows.groupBy("content").agg(F.min(where).alias("place"), F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")),
        "sharding-groups",
    )
    most = (groups.agg(F.sum("bytes")).first()[0] or 0) / shards
    heavy = groups.where(F.col("bytes") >= max(1.0, most * HEAVY)).orderBy(F.desc("bytes"), "content")
    pieces = place_heavy([(r.content, r.bytes, r.rows) for r in heavy.collect()], shards, most)
    placed = docs.sparkSession.createDataFrame(
        [(p.content, p.low, p.high, p.placed) for p in pieces], "heavy long, low double, high double, placed int"
    )
    deal = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    own = (F.col("content") == F.col("heavy")) & (deal >= F.col("low")) & (deal < F.col("high"))
    positions = _positions(rows)
    joined = (
        rows.select("doc_id", "size", "text_crc32", "content", "by_length")
        .join(groups.select("content", "place.by_source", "place.by_lang"), "content")
        .join(F.broadcast(placed), own, "left")  # at most shards / HEAVY texts
        .select("doc_id", "size", "text_crc32", "placed", F.xxhash64("content").alias("spread"), *[c.alias(d) for d, c in positions.items()])
    )
    found = stored(joined, "sharding-coordinates")
    taken = {r.placed: r.bytes for r in found.groupBy("placed").agg(F.sum("size").alias("bytes")).collect()}
    return found, [max(0.0, most - taken.get(s, 0)) for s in range(shards)]


def _histograms(rows: DataFrame, nodes: list[Node], values: dict[str, Column]) -> dict:
    """Bytes per node, dimension and bin: at most nodes x dimensions x BINS rows."""
    node = F.coalesce(*[F.when(n.inside, F.lit(k)) for k, n in enumerate(nodes)])
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("bin")) for d, v in values.items()])
    found: dict = defaultdict(lambda: defaultdict(dict))
    counted = (
        rows.select(node.alias("node"), "size", F.explode(cells).alias("cell"))
        .where("node IS NOT NULL AND cell.bin IS NOT NULL")
        .groupBy("node", "cell.dimension", "cell.bin")
        .agg(F.sum("size").alias("bytes"))
    )
    for r in counted.collect():
        found[r.node][r.dimension][r.bin] = r.bytes
    return found


def _median(weights: dict[int, int], share: float) -> tuple[int, float]:
    """The bin where ``share`` of the weight is reached, and the part of it below."""
    bins = sorted(weights)
    sums = np.cumsum([weights[b] for b in bins])
    k = int(np.searchsorted(sums, sums[-1] * share))
    before = sums[k] - weights[bins[k]]
    return bins[k], (sums[-1] * share - before) / weights[bins[k]]


def grow_tree(rows: DataFrame, room: list[float]) -> list[Node]:
    """Split the space until every node is one shard, filled in proportion to its room.

    All nodes of a level are split by the same two jobs.  The first gives the
    bytes along each dimension; a node is cut at the weighted median of its
    widest one.  Documents on the cut are told apart by their text's hash,
    whose histogram the second job gives.  Shares follow the room of the shards
    on each side, whose number need not be a power of two.
    """
    nodes = [Node(0, len(room), F.lit(True))]
    while wide := [n for n in nodes if n.shards > 1]:
        along = _histograms(rows, wide, {d: F.col(d) for d in DIMENSIONS})
        cuts = {}
        for k, n in enumerate(wide):
            widths = {d: max(b) - min(b) for d, b in along[k].items()}
            dimension = max(DIMENSIONS, key=lambda d: widths.get(d, 0))
            if along[k]:
                middle, end = n.first + n.shards // 2, n.first + n.shards
                share = sum(room[n.first : middle]) / (sum(room[n.first : end]) or 1.0)
                cuts[k] = (dimension, *_median(along[k][dimension], share))
        fine = F.shiftrightunsigned("spread", 52).cast("int")
        tied = [F.when(n.inside & (F.col(cuts[k][0]) == cuts[k][1]), fine) for k, n in enumerate(wide) if k in cuts]
        ties = _histograms(rows, wide, {"ties": F.coalesce(*tied, F.lit(None).cast("int"))}) if tied else {}
        halves = []
        for k, n in enumerate(wide):
            if k in cuts:
                dimension, cut, part = cuts[k]
                edge, over = _median(ties[k]["ties"], part)
                left = (F.col(dimension) < cut) | ((F.col(dimension) == cut) & (fine < edge + (over > 0.5)))
            else:
                left = F.lit(True)  # no rows
            halves += [
                Node(n.first, n.shards // 2, n.inside & left),
                Node(n.first + n.shards // 2, n.shards - n.shards // 2, n.inside & ~left),
            ]
        nodes = [n for n in nodes if n.shards == 1] + halves
    return nodes


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each row's number among the task's rows of its shard."""
    part, counts = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        nth = np.zeros(len(shard), np.int64)
        for s in np.unique(shard).tolist():
            own = np.flatnonzero(shard == s)
            nth[own] = counts[s] + np.arange(len(own))
            counts[s] += len(own)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(shard), part, np.int32)), pa.array(nth)],
            [*batch.schema.names, "part", "nth"],
        )


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard and place of every document.

    Shards are the leaves of a k-d tree over source, language and length, of
    near-equal bytes (a text's UTF-8 bytes plus 8).  Equal texts share a shard
    unless no shard has room for them all.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, which counts a shard's rows from 0
    without gaps: rows are numbered within each task, and the tasks' counts
    are summed up into offsets.  NULL texts are empty; an empty table gives
    no rows.
    """
    rows, room = _coordinates(docs, shards)
    leaves = grow_tree(rows.where("placed IS NULL"), room)
    shard = F.coalesce("placed", *[F.when(n.inside, F.lit(n.first)) for n in leaves])
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = stored(
        rows.select("doc_id", "size", "text_crc32", shard.alias("shard")).mapInArrow(
            _number, f"doc_id {kind}, size long, text_crc32 long, shard int, part int, nth long"
        ),
        "sharding-numbered",
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        numbered.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")),
        "sharding-offsets",
    )
    return numbered.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth")).alias("slot")
    )
