"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.store import stored
from seasonscope.llm.words import find_words, slices, text_bytes, window_hashes, word_hashes

#: Signs that prose seldom holds.
SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when its text holds it again.
REPEAT_WINDOW = 8

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _count(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive bounds."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_words(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Per document, the words in windows of ``width`` words that it holds twice or more."""
    windows = window_hashes(hashes, width)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(doc[: len(windows)] == doc[width - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[inside]
    order = np.lexsort((keys, doc[inside]))
    sorted_keys, sorted_doc = keys[order], doc[inside][order]
    same = (sorted_keys[1:] == sorted_keys[:-1]) & (sorted_doc[1:] == sorted_doc[:-1])
    repeated = np.zeros(len(order), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    change = np.zeros(len(hashes) + 1, np.int64)
    starts = inside[order[repeated]]
    change[starts] += 1
    np.add.at(change, starts + width, -1)
    return _count(np.cumsum(change[:-1]) > 0, first)


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = batch.column("text")
            data, bounds = text_bytes(texts)
            words = find_words(texts)
            hashes = word_hashes(words)
            echo = np.zeros(len(hashes), dtype=bool)
            echo[1:] = hashes[1:] == hashes[:-1]
            echo[words.first[:-1][words.first[:-1] < len(hashes)]] = False
            lines = [_repeated_lines(x) for x in texts.fill_null("").cast(pa.large_binary()).to_pylist()]
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[words.starts] += 1
            in_word[words.ends] -= 1
            in_word = np.cumsum(in_word[:-1]) > 0
            columns = {
                "n_words": np.diff(words.first),
                "word_chars": _count(in_word & (data & 0xC0 != 0x80), bounds),
                "n_symbols": _count(_IS_SYMBOL[data], bounds),
                "n_lines": np.array([n for n, _ in lines], np.int64),
                "n_dup_lines": np.array([d for _, d in lines], np.int64),
                "n_repeat_words": repeated_words(hashes, words.first, REPEAT_WINDOW),
                "n_echo_words": _count(echo, words.first),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(x) for x in columns.values()],
                ["doc_id", "lang", "source", *columns],
            )


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each whole text; a NULL text has none of anything."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _measure,
        f"doc_id {kind}, lang string, source string, n_words long, word_chars long, n_symbols long, "
        "n_lines long, n_dup_lines long, n_repeat_words long, n_echo_words long",
    )


#: Measures that are judged, each with the least distance of its limits from
#: the middle half of its group, so that an even group does not lose documents
#: over a trifle.
SHARES: dict[str, tuple[str, float]] = {
    "symbol_share": ("n_symbols / word_chars", 0.03),
    "echo_share": ("n_echo_words / n_words", 0.15),
    "dup_line_share": ("n_dup_lines / n_lines", 0.5),
    "word_length": ("word_chars / n_words", 2.0),
}
#: A limit lies this many times the middle half's width away from it.
REACH = 6.0
#: A wider group counts for as much in a group's quartiles as this many documents.
PRIOR_ROWS = 200


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limits of every share, per language and source.

    Each group has one quantile sketch per share.  Sketches merge, so the quartiles of
    languages and of the whole corpus need no further reading.  A group's
    quartiles are averaged with its language's, and those with the corpus's, by numbers of
    documents: the more a group has, the more its limits are its own.
    """
    own = stored(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(F.col(c)).alias(c) for c in SHARES]
        ),
        "quality-sketches",
    )
    merged = [F.struct(F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(F.col(c)).alias(c) for c in SHARES])]
    by_language = own.groupBy(F.col("lang").alias("language")).agg(merged[0].alias("of_language"))
    overall = own.agg(merged[0].alias("of_all"))

    def quartile(name: str, rank: float) -> Column:
        narrow, language, corpus = (
            F.kll_sketch_get_quantile_double(F.col(c), F.lit(rank)) for c in (name, f"of_language.{name}", f"of_all.{name}")
        )
        rows = F.col("of_language.rows")
        wide = (language * rows + corpus * PRIOR_ROWS) / (rows + PRIOR_ROWS)
        return (narrow * F.col("rows") + wide * PRIOR_ROWS) / (F.col("rows") + PRIOR_ROWS)

    def limits(name: str) -> list[Column]:
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        reach = F.greatest((high - low) * REACH, F.lit(SHARES[name][1]))
        return [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]

    return (
        own.join(by_language, F.col("lang").eqNullSafe(F.col("language")))
        .join(F.broadcast(overall))  # one row
        .select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            *[limit for name in SHARES for limit in limits(name)],
        )
    )


def judge(docs: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Counts and a verdict for every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows.  The others are
    held against the limits of their language and source (NULL is a value of
    its own); ``kept`` needs every share within them.  NULL and empty texts
    fail; repeated rows are judged alike; an empty table gives no rows.  The
    sketches are approximate, so limits can differ slightly between runs.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(measure(docs).withColumn("base_failed", failed), "quality-measures")
    judged = measured.select("*", *[F.when(~F.col("base_failed"), F.expr(x)).alias(c) for c, (x, _) in SHARES.items()])
    limits = stored(adaptive_limits(judged.where("NOT base_failed")), "quality-limits")
    within = [F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high")) for c in SHARES]
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return judged.join(limits, same, "left").withColumn(
        "kept", ~F.col("base_failed") & within[0] & within[1] & within[2] & within[3]
    )
