"""Toxicity scores: a finite-state clause grammar with learned insult weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.llm import grammar
from seasonscope.llm.store import stored
from seasonscope.llm.words import IS_SPACE, find_words, slices, word_hashes

#: Most labelled documents that the weights are learned from.
LEARNED_ROWS = 50_000
#: Most insults kept, by how surely they mark toxic documents.
MOST_INSULTS = 5_000

#: ASCII signs end a word here, apart from the apostrophe.
SEPARATOR = IS_SPACE.copy()
SEPARATOR[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != 0x27]] = True
CLAUSE_END = np.zeros(256, dtype=bool)
CLAUSE_END[list(b".!?;:\n")] = True
FEATURES = [f"{mark}_weight" for mark in grammar.MARKS]
#: How the marks add up to what a document's insults and its threats score.
COMBINED = np.zeros((len(grammar.MARKS), 2))
for _row, _mark in enumerate(grammar.MARKS):
    COMBINED[_row, int(_mark == grammar.MENACE)] = grammar.FACTORS[_mark]


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: crc32 of the id modulo 5 is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.fill_null(""))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(word, toxic, clean)``: documents with the word, summed per slice."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words = find_words(_lowered(batch.column("text")), separators=SEPARATOR)
            hashes = word_hashes(words)
            doc = np.repeat(np.arange(len(batch)), np.diff(words.first))
            order = np.lexsort((doc, hashes))
            hashes, doc = hashes[order], doc[order]
            new_word = np.ones(len(order), dtype=bool)
            new_word[1:] = hashes[1:] != hashes[:-1]
            new = new_word.copy()
            new[1:] |= doc[1:] != doc[:-1]
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[doc] == 1
            starts = np.flatnonzero(new_word)
            data = words.data.tobytes()
            at = order[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([data[s:e] for s, e in zip(words.starts[at], words.ends[at])], pa.binary()).cast(pa.string()),
                    pa.array(np.add.reduceat((new & toxic).astype(np.int64), starts) if len(starts) else starts),
                    pa.array(np.add.reduceat((new & ~toxic).astype(np.int64), starts) if len(starts) else starts),
                ],
                ["word", "toxic", "clean"],
            )


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words that mark toxic documents, with their log-odds weights.

    ``labelled`` has ``text`` and ``toxic``.  A word must occur in one of a
    hundred toxic documents, five at least, and seven times as often there as in
    clean ones.
    """
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), sum(n for t, n in counts.items() if t != 1)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (
        labelled.select("text", "toxic")
        .mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(5, toxic / 100))
        .withColumn("weight", weight)
        .where("weight > 2")
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "word")
        .limit(MOST_INSULTS)
    )
    return {r.word: r.weight for r in found.collect()}


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the known words in order; what each means in every language of the grammar."""

    keys: np.ndarray
    kinds: np.ndarray  # class per word and language
    votes: np.ndarray  # whether the word speaks for the language
    weights: np.ndarray


def _lexicon(insults: dict[str, float]) -> Lexicon:
    everywhere = {w: kind for kind, own in grammar.WORDS.items() for w in own.split()} | {w: grammar.INSULT for w in insults}
    context = [{w: kind for kind, words in own.items() for w in words.split()} for own in grammar.CONTEXT.values()]
    names = sorted(everywhere.keys() | {w for own in context for w in own})
    keys = word_hashes(find_words(pa.array(names)))
    order = np.argsort(keys)
    kinds = np.array([[everywhere.get(w, own.get(w, grammar.OTHER)) for own in context] for w in names])
    votes = np.array([[w in own for own in context] for w in names])
    return Lexicon(keys[order], kinds[order], votes[order], np.array([insults.get(w, 0.0) for w in names])[order])


def clause_features(docs: DataFrame, insults: dict[str, float], keep: str) -> DataFrame:
    """The column ``keep`` and the weight under each mark of the grammar."""
    table = _lexicon(insults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                weights = _weigh(batch.column("text"), table)
                yield pa.RecordBatch.from_arrays([batch.column(keep), *map(pa.array, weights.T)], [keep, *FEATURES])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select("text", keep).mapInArrow(run, ", ".join([f"{keep} {kind}", *[f"{c} double" for c in FEATURES]]))


def _weigh(texts: pa.Array, known: Lexicon) -> np.ndarray:
    """Weight per document and mark; only clauses with an insult, or a threat and a target, are walked.

    A document is read in the language that most of its known words speak for.
    """
    words = find_words(_lowered(texts), separators=SEPARATOR)
    hashes = word_hashes(words)
    at = np.minimum(np.searchsorted(known.keys, hashes), len(known.keys) - 1)
    hits = np.flatnonzero(known.keys[at] == hashes)
    doc = np.searchsorted(words.first, hits, side="right") - 1
    votes = [np.bincount(doc, weights=own, minlength=len(texts)) for own in known.votes[at[hits]].T]
    kind = known.kinds[at[hits], np.argmax(votes, axis=0)[doc]]
    hits, doc, kind = (x[kind != grammar.OTHER] for x in (hits, doc, kind))
    ends = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(CLAUSE_END[words.data], out=ends[1:])
    clause = ends[words.starts[hits]] + doc  # clauses also end with their document
    weight = known.weights[at[hits]]
    total = np.zeros((len(texts), len(grammar.MARKS)))
    threatening = np.intersect1d(clause[kind == grammar.THREAT], clause[kind == grammar.TARGET])
    walked = np.isin(clause, np.concatenate([clause[kind == grammar.INSULT], threatening]))
    rows = zip(*(x[walked].tolist() for x in (doc, clause, hits, kind, weight)))
    current, own = None, []
    for d, c, position, k, w in rows:
        if current != (d, c):
            _add(total, current, own)
            current, own = (d, c), []
        own.append((position, k, w))
    _add(total, current, own)
    return total


def _add(total: np.ndarray, current: tuple[int, int] | None, clause: list) -> None:
    for mark, weight in grammar.score_clause(clause).items():
        total[current[0], grammar.MARKS.index(mark)] += weight


@dataclass(frozen=True)
class Model:
    """Insults with their weights, and how a document's insults and threats count."""

    insults: dict[str, float]
    bias: float
    factors: list[float]


def _combined() -> list[Column]:
    """The logs of what a document's insults and its threats score."""
    return [F.log1p(sum(F.col(c) * float(x) for c, x in zip(FEATURES, own) if x)) for own in COMBINED.T]


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most about ``LEARNED_ROWS`` labelled documents, chosen by hash.

    Held-out documents are never used; a document labelled both ways is toxic.
    The grammar fixes how context changes an insult; only the scale of insults
    and of threats is fitted, and neither can lower a score.  Without labels of both
    kinds every score is the share of toxic ones.
    """
    known = labels.where("toxic IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    part = min(1.0, LEARNED_ROWS / max(1, known.count()))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    chosen = sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most about LEARNED_ROWS ids and labels, so the texts need not be shuffled.
    labelled = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-labelled"
    )
    insults = learn_insults(labelled)
    sample = stored(
        clause_features(labelled, insults, "toxic").select(
            array_to_vector(F.array(*_combined())).alias("features"), F.col("toxic").cast("double").alias("label")
        ),
        "toxicity-features",
    )
    rate = sample.agg(F.avg("label")).first()[0] or 0.0
    if 0 < rate < 1:
        bounds = DenseMatrix(1, 2, [0.0, 0.0])
        model = LogisticRegression(regParam=1e-3, lowerBoundsOnCoefficients=bounds).fit(sample)
        return Model(insults, float(model.intercept), [float(x) for x in model.coefficients])
    return Model(insults, float(np.log((rate + 1e-6) / (1 - rate + 1e-6))), [0.0, 0.0])


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1
    from 0.5) and the weights by mark.  Only the text enters a score.  NULL
    and empty texts score like texts without insults and threats; repeated rows are scored
    alike; an empty table gives no rows.
    """
    model = learn(docs, labels)
    inner = F.lit(model.bias)
    for value, factor in zip(_combined(), model.factors):
        inner = inner + value * factor
    return (
        clause_features(docs, model.insults, "doc_id")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-inner))).alias("score"), *FEATURES)
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns, without a shuffle."""
    model = learn(docs, labels)
    table = _lexicon(model.insults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                inner = model.bias + np.log1p(_weigh(batch.column("text"), table) @ COMBINED) @ np.array(model.factors)
                yield batch.filter(pa.array(inner < 0))

    return docs.mapInArrow(run, docs.schema)
