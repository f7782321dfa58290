"""Delete runs of lines that an earlier document, or an earlier place, has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.bloom import repeated_hashes
from seasonscope.llm.store import stored
from seasonscope.llm.words import window_hashes

#: Lines of the shortest run that is deleted whatever its words.
RUN = 2
#: Words from which a single line is a run of its own.
LONG = 35


def _lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """All lines of a text, and which of them hold a word."""
    lines = text.split(b"\n")
    return lines, [k for k, line in enumerate(lines) if line.strip()]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each single line and of each window of RUN lines.

    ``own`` flags what is deleted if it occurs earlier: windows, long lines,
    and lines of texts too short for a window.  Other lines only show where
    such a line occurs first.
    """
    for batch in batches:
        docs, starts, sizes, owns, runs = [], [], [], [], []
        for k, text in enumerate(batch.column("text").cast(pa.binary())):
            lines, spoken = _lines(text.as_py() or b"")
            hashes = np.array([xxhash.xxh64_intdigest(lines[i].strip()) for i in spoken], np.uint64)
            single = [len(spoken) < RUN or (len(lines[i]) >= 2 * LONG - 1 and len(lines[i].split()) >= LONG) for i in spoken]
            for size, own in ((1, single), (RUN, [True] * max(0, len(spoken) - RUN + 1))):
                docs.append(np.full(len(own), k))
                starts.append(np.arange(len(own), dtype=np.int32))
                sizes.append(np.full(len(own), size, np.int32))
                owns.append(np.array(own, dtype=bool))
                runs.append(window_hashes(hashes, size))
        if docs:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.concatenate(docs))),
                    pa.array(np.concatenate(starts)),
                    pa.array(np.concatenate(sizes)),
                    pa.array(np.concatenate(owns)),
                    pa.array(np.concatenate(runs).view(np.int64)),
                ],
                ["doc_id", "start", "size", "own", "run"],
            )


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, runs in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
            lines, spoken = _lines(text.as_py() or b"")
            gone = {spoken[r["start"] + i] for r in (runs.as_py() or ()) for i in range(r["size"])}
            counts.append(len(spoken))
            removed.append(len(gone))
            kept.append(b"\n".join(line for k, line in enumerate(lines) if k not in gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_lines", "n_removed", "text"],
        )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without the runs of lines that occur earlier.

    Lines without words do not count and stay.  A run has two lines or more,
    or is one line of at least 35 words, or the only line of a text.  Each is
    held against its first occurrence, by doc_id and place, anywhere in the
    corpus; later ones are deleted, longer runs window by window.  The first
    occurrence of a line always stays.

    Returns ``doc_id``, ``n_lines`` (with a word), ``n_removed`` and ``text``.
    NULL texts are empty.  Rows that repeat a doc_id are one document.
    An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = stored(
        docs.select("doc_id", "text").mapInArrow(_windows, f"doc_id {kind}, start int, size int, own boolean, run long"),
        "line-windows",
    )
    place = F.struct("doc_id", "start")
    first = stored(
        windows.groupBy("run")
        .agg(F.min(place).alias("first"), F.max(F.when(F.col("own"), place)).alias("last"))
        .where("first < last")
        .drop("last"),
        "line-runs",
    )
    later = windows.where("own").join(first, "run").where(place > F.col("first"))
    deleted = stored(later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("runs")), "line-deleted")
    # Texts are joined with the list only if it may name them; the others need no shuffle.
    listed = repeated_hashes(deleted.select(F.xxhash64("doc_id").alias("hash"), F.lit(True).alias("more")), deleted.count())
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    def split(named: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = shared.value.may_repeat(batch.column("hash").to_numpy())
                yield batch.filter(pa.array(found == named)).select(["id", "text"])

        return docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(run, f"id {kind}, text string")

    runs = deleted.schema["runs"].dataType
    changed = split(True).join(deleted, F.col("id").eqNullSafe(F.col("doc_id")), "left").select("id", "text", "runs")
    rest = split(False).select("id", "text", F.lit(None).cast(runs).alias("runs"))
    result = f"doc_id {kind}, n_lines long, n_removed long, text string"
    return changed.unionByName(rest).withColumnRenamed("id", "doc_id").mapInArrow(_delete, result)
