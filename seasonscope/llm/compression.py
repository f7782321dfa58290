"""Quality scores from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are trained on labelled texts, one per label.  A
text is compressed with each, piece by piece, so that it is measured against
the dictionary and not against itself.  The difference of the two sizes per
byte of text becomes a probability by logistic calibration.  A text that repeats
itself is small with either dictionary, whatever its words; the calibration
therefore also knows the smaller of the two sizes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.store import stored
from seasonscope.llm.toxicity import held_out

#: Most labelled documents, about, that are learned from.
LEARNED_ROWS = 50_000
#: Most pieces of text that a dictionary is trained on.
TRAINED_PIECES = 20_000
PIECE_BYTES = 512
DICTIONARY_BYTES = 110 << 10
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """A dictionary per label, and how the difference of sizes and the smaller size count."""

    bad: bytes
    good: bytes
    bias: float = 0.0
    factors: tuple[float, float] = (0.0, 0.0)


def _pieces(text: bytes) -> list[bytes]:
    return [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]


@functools.lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """One compressor per dictionary and worker process, kept between tasks."""
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def compressed_sizes(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers per text, each per byte of it.

    ``difference`` is how much larger the text is with the bad dictionary than
    with the good one; ``size`` is the smaller of the two, 1 at most.  NULL
    and empty texts have the difference 0 and the size 1.
    """
    with_bad, with_good = _compressor(model.bad), _compressor(model.good)
    difference, size = np.zeros(len(texts)), np.ones(len(texts))
    for row, text in enumerate(texts.cast(pa.large_binary())):
        if data := text.as_py():
            pieces = _pieces(data)
            bad = sum(len(with_bad.compress(p)) for p in pieces)
            good = sum(len(with_good.compress(p)) for p in pieces)
            difference[row] = (bad - good) / len(data)
            size[row] = min(1.0, min(bad, good) / len(data))
    return difference, size


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(label, piece)`` of labelled texts."""
    for batch in batches:
        for k in range(len(batch)):
            pieces = _pieces(batch.column("text").cast(pa.large_binary())[k].as_py() or b"")
            labels = pa.repeat(batch.column("label")[k], len(pieces))
            yield pa.RecordBatch.from_arrays([labels, pa.array(pieces, pa.binary())], ["label", "piece"])


def train_dictionary(pieces: DataFrame) -> bytes:
    """A dictionary from at most ``TRAINED_PIECES`` of the pieces, chosen by hash.

    Where the examples are few, it is their text itself.
    """
    chosen = pieces.select("piece").orderBy(F.xxhash64("piece"), "piece").limit(TRAINED_PIECES).collect()
    samples = [bytes(r.piece) for r in chosen]
    if sum(map(len, samples)) < 2 * DICTIONARY_BYTES:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most about ``LEARNED_ROWS`` documents labelled 0 or 1.

    One half gives the dictionaries, the other the calibration, since texts in
    a dictionary compress better than others like them.  Held-out documents are
    never used; a document labelled both ways is bad.  Without labels of both
    kinds in each half, every score is the share of good ones.
    """
    known = labels.where("quality IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    part = min(1.0, LEARNED_ROWS / max(1, known.count()))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    chosen = sampled.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    # At most about LEARNED_ROWS ids and labels, so the texts need not be shuffled.
    labelled = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0).alias("trains")),
        "quality-labelled",
    )
    counts = {(r.trains, r.label): r["count"] for r in labelled.groupBy("trains", "label").count().collect()}
    if len(counts) < 4:
        good = sum(n for (_, label), n in counts.items() if label == 1)
        rate = (good + 1e-6) / (sum(counts.values()) + 2e-6)
        return Model(b"", b"", float(np.log(rate / (1 - rate))))
    pieces = stored(labelled.where("trains").select("text", "label").mapInArrow(_cut, "label int, piece binary"), "quality-pieces")
    bad, good = (train_dictionary(pieces.where(F.col("label") == label)) for label in (0, 1))
    sample = stored(_measured(labelled.where("NOT trains"), "label", Model(bad, good)), "quality-sizes")
    points = sample.select(array_to_vector(F.array("difference", "size")).alias("features"), F.col("label").cast("double"))
    fit = LogisticRegression(regParam=1e-4).fit(points)
    return Model(bad, good, float(fit.intercept), tuple(float(x) for x in fit.coefficients))


def _measured(docs: DataFrame, keep: str, model: Model) -> DataFrame:
    """The column ``keep``, and the ``difference`` and ``size`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compressed_sizes(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(keep), *map(pa.array, found)], [keep, "difference", "size"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select("text", keep).mapInArrow(run, f"{keep} {kind}, difference double, size double")


def score(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Score every document for quality.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from
    ``least``), ``difference`` and ``size``.  Only the text enters a score, and all
    of it does.  NULL and empty texts score like texts that favour neither dictionary;
    repeated rows are scored alike; an empty table gives no rows.
    """
    model = learn(docs, labels)
    inner = F.lit(model.bias) + F.col("difference") * model.factors[0] + F.col("size") * model.factors[1]
    return (
        _measured(docs, "doc_id", model)
        .withColumns({"held_out": held_out(F.col("doc_id")), "score": 1 / (1 + F.exp(-inner))})
        .select("doc_id", "held_out", "score", (F.col("score") >= least).cast("int").alias("predicted"), "difference", "size")
    )
