"""Pack tokenized documents into fixed-length sequences: concatenate and cut."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.store import stored
from seasonscope.llm.tokens import WordEncoder, read_vocabulary


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, kept between its tasks."""
    return WordEncoder(vocabulary)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Rows ``(doc_id, ids, tokens, part, before)``.

    ``part`` is the task that read the document and ``before`` the number of
    tokens of the task's earlier documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for k in range(0, len(batch), 2000):
                ids = encoder.encode(texts.slice(k, 2000), end_id).cast(pa.binary())
                tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // encoder.dtype.itemsize
                sums = total + np.cumsum(tokens)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(k, 2000),
                        ids,
                        pa.array(tokens),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(sums - tokens),
                    ],
                    ["doc_id", "ids", "tokens", "part", "before"],
                )
                total = int(sums[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, tokens long, part int, before long"
    )


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Place the tokens of all documents into sequences of ``length`` tokens.

    Every document is encoded and closed by ``end_id``.  The documents stand
    one after another in one long row of tokens: the totals of the tasks that
    read them are summed up into offsets, so each task knows where its own
    begin.  The row is cut every ``length`` tokens; only the last sequence can
    be shorter.  Returns one row per piece of a document: ``doc_id``,
    ``start`` (its document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    ``vocabulary`` is a tokenizer file (default: in TOKENIZER_DIR).  NULL and
    empty texts are a closing token alone; repeated rows are packed each;
    an empty table gives no rows.
    """
    encoded = stored(tokenize(docs, read_vocabulary(vocabulary), end_id), "packing-tokens")
    wide = WordEncoder(read_vocabulary(vocabulary)).dtype.str
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        encoded.groupBy("part")
        .agg(F.sum("tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")),
        "packing-offsets",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                yield _pieces(batch.slice(k, 200), np.dtype(wide), length)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        encoded.join(offsets, "part")
        .select("doc_id", "ids", "tokens", (F.col("offset") + F.col("before")).alias("place"))
        .mapInArrow(
            cut,
            f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def _pieces(docs: pa.RecordBatch, kept: np.dtype, length: int) -> pa.RecordBatch:
    """Cut the documents at the multiples of ``length`` in the long row."""
    tokens = docs.column("tokens").to_numpy()
    place = docs.column("place").to_numpy()
    count = (place + tokens - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(tokens)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.maximum(place[row], (place[row] // length + nth) * length)
    end = np.minimum((place + tokens)[row], (begin // length + 1) * length)
    start = begin - place[row]
    ids = [np.frombuffer(x.as_buffer(), kept).astype("<u4") for x in docs.column("ids")]
    pieces = [ids[r][s : s + n].tobytes() for r, s, n in zip(row.tolist(), start.tolist(), (end - begin).tolist())]
    return pa.RecordBatch.from_arrays(
        [
            docs.column("doc_id").take(pa.array(row)),
            pa.array(start),
            pa.array(end - begin),
            pa.array(pieces, pa.binary()),
            pa.array(tokens[row]),
            pa.array(begin // length),
            pa.array(begin % length),
        ],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
