"""Remove passages that recur anywhere in the corpus, found by hashes around anchor phrases."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.bloom import repeated_hashes
from seasonscope.llm.store import stored
from seasonscope.llm.words import Words, find_words, mix, slices, window_hashes, word_hashes

#: Words of the shortest passage that is removed.
PASSAGE = 35
#: Words of an anchor phrase.  Every passage holds REACH of them.
PHRASE = 8
REACH = PASSAGE - PHRASE + 1
#: Snippets that share one automaton; those of one anchor stay together.
SHARD = 5_000
#: An anchor at more places than this is common: its passages are counted one
#: by one, so that no task holds all its snippets.  The number rises with the
#: corpus where needed to keep the list of common anchors to MOST_COMMON.
COMMON = 2 * SHARD
MOST_COMMON = 1_000_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values, by first value."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchor phrases.

    In every passage-long run of words the phrase with the smallest hash is an
    anchor.  Equal runs therefore have an equal anchor at an equal place.
    """
    phrases = window_hashes(hashes, PHRASE)
    least = _slide(phrases, REACH, np.minimum)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = doc[: len(least)] == doc[PASSAGE - 1 :][: len(least)]
    # The largest minimum of the runs around a phrase is its own hash, if it is least in one.
    edge = np.zeros(REACH - 1, np.uint64)
    around = _slide(np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), REACH, np.maximum)
    at = np.flatnonzero((around == phrases) & (around > 0)) if len(least) else np.zeros(0, np.int64)
    return at, phrases[at]


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words = find_words(batch.column("text"))
            # Anchors are minima; mixed again, their leading bits are even.
            values, counts = np.unique(mix(anchors(words, word_hashes(words))[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts > 1)], ["hash", "more"])


def examples(texts: pa.Array, anchor: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of distinct snippets, and which of them are settled.

    The first two places of a text under one anchor stand for all: with them
    sent on, any further place is known to recur as a whole.
    """
    kind = texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((place, anchor, kind))
    kind, anchor, place = kind[order], anchor[order], place[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (kind[1:] != kind[:-1]) | (anchor[1:] != anchor[:-1])
    new = first.copy()
    new[1:] |= place[1:] != place[:-1]
    count = np.cumsum(new)
    earlier = count - np.maximum.accumulate(np.where(first, count, 0))
    return order[new], earlier[new] >= 2


def locate(snippets: pa.Table) -> pa.Table:
    """Find the recurring passages in snippets around equal anchors.

    A snippet found at two places recurs as a whole.  In the others, runs of
    passage length that have a second place confirm a passage; all passages
    are compiled into one automaton over words, and those snippets are
    streamed through it.  Returns the words to remove: ``content, start, end``.
    """
    column = snippets.column("words").combine_chunks().dictionary_encode()
    kind, texts = column.indices.to_numpy(), column.dictionary
    origin, start = snippets.column("origin").to_numpy(), snippets.column("start").to_numpy()
    order = np.lexsort((start, origin, kind))
    moved = (kind[order][1:] == kind[order][:-1]) & (
        (origin[order][1:] != origin[order][:-1]) | (start[order][1:] != start[order][:-1])
    )
    whole = np.zeros(len(texts), dtype=bool)
    whole[kind[order][1:][moved]] = True
    example = np.zeros(len(texts), np.int64)
    example[kind] = np.arange(len(kind))  # any row with the text; it has one place unless the whole recurs

    words = find_words(texts)
    hashes = word_hashes(words)
    runs = window_hashes(hashes, PASSAGE)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    inside = np.flatnonzero(row[: len(runs)] == row[PASSAGE - 1 :][: len(runs)])
    owner, run = row[inside], runs[inside]
    place, source = start[example[owner]] + inside - words.first[owner], origin[example[owner]]
    order = np.lexsort((place, source, run))
    elsewhere = (run[order][1:] == run[order][:-1]) & (
        (place[order][1:] != place[order][:-1]) | (source[order][1:] != source[order][:-1])
    )
    recurring = np.unique(np.concatenate([run[order][1:][elsewhere], run[whole[owner]]]))
    begins = inside[~whole[owner] & np.isin(run, recurring)]

    lows, highs = np.zeros(len(texts), np.int64), np.where(whole, np.diff(words.first), 0)
    if len(begins):
        partly, new = np.unique(row[begins], return_index=True)
        ends = np.append(begins[new[1:] - 1], begins[-1]) + PASSAGE
        _, ids = np.unique(hashes, return_inverse=True)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for low, high in zip(begins[new].tolist(), ends.tolist()):
            automaton.add_word(tuple(ids[low:high].tolist()), high - low)
        automaton.make_automaton()
        for k in partly.tolist():
            own = tuple(ids[words.first[k] : words.first[k + 1]].tolist())
            # All matches hold the anchor, so together they are one run of words.
            matches = [(end + 1 - length, end + 1) for end, length in automaton.iter(own)]
            lows[k], highs[k] = min(s for s, _ in matches), max(e for _, e in matches)
    found = np.flatnonzero(highs[kind] > 0)
    return pa.table(
        {
            "content": snippets.column("content").combine_chunks().take(pa.array(found)),
            "start": pa.array((start + lows[kind])[found].astype(np.int32)),
            "end": pa.array((start + highs[kind])[found].astype(np.int32)),
        }
    )


def _locate_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``locate`` to shards of whole anchors; the rows come sorted by anchor.

    Settled snippets have no words and pass as they are.
    """
    held: list[pa.RecordBatch] = []
    for batch in (whole.slice(k, SHARD) for whole in batches for k in range(0, len(whole), SHARD)):
        settled = pc.is_null(batch.column("words"))
        yield batch.filter(settled).select(["content", "start", "end"])
        batch = batch.filter(pc.invert(settled))
        anchor = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if sum(map(len, held)) + last >= SHARD and (last or held):
            first_new = int(np.searchsorted(anchor, held[-1].column("anchor")[-1].as_py(), side="right")) if held else 0
            cut = max(last, first_new)
            if cut < len(batch):
                yield from locate(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held, batch = [], batch.slice(cut)
        if len(batch):
            held.append(batch)
    if held:
        yield from locate(pa.Table.from_batches(held)).to_batches()


def common_anchors(docs: DataFrame, found: Broadcast, most: int) -> np.ndarray:
    """Hashes of the anchors at more than ``most`` places, of those that may repeat."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = find_words(batch.column("text"))
                values, counts = np.unique(mix(anchors(words, word_hashes(words))[1]), return_counts=True)
                again = found.value.may_repeat(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[again].view(np.int64)), pa.array(counts[again])], ["hash", "places"]
                )

    counted = docs.select("text").mapInArrow(count, "hash long, places long").groupBy("hash").agg(F.sum("places").alias("places"))
    return np.array([r.hash for r in counted.where(F.col("places") > most).collect()], np.int64).view(np.uint64)


def common_passages(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Recurring passages around common anchors: rows ``(content, start, end)``.

    Runs of passage length whose smallest phrase is a common anchor are counted
    by their hash.  Equal runs have equal anchors, so a run that is counted
    twice here recurs, and no other can.  Runs that a task meets twice are
    settled there; only one of them is sent on, for the other tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = find_words(batch.column("text"))
                hashes = word_hashes(words)
                least = mix(_slide(window_hashes(hashes, PHRASE), REACH, np.minimum))
                doc = np.repeat(np.arange(len(batch)), np.diff(words.first))
                inside = doc[: len(least)] == doc[PASSAGE - 1 :][: len(least)]
                at = np.flatnonzero(inside & np.isin(least, shared.value))
                run, first, own, places = np.unique(
                    window_hashes(hashes, PASSAGE)[at], return_index=True, return_inverse=True, return_counts=True
                )
                settled = at[places[own] > 1]
                # Settled runs that begin at neighbouring words are one row.
                new = np.ones(len(settled), dtype=bool)
                new[1:] = (np.diff(settled) > 1) | (np.diff(doc[settled]) > 0)
                start = np.concatenate([settled[new], at[first]])
                last = np.concatenate([settled[np.append(new[1:], True)] if len(new) else settled, at[first]])
                none = np.arange(len(start)) < new.sum()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([np.zeros(new.sum(), np.int64), run.view(np.int64)]), mask=none),
                        pa.array(np.concatenate([np.zeros(new.sum(), np.int64), places])),
                        batch.column("content").take(pa.array(doc[start])),
                        pa.array((start - words.first[doc[start]]).astype(np.int32)),
                        pa.array((last - words.first[doc[start]] + PASSAGE).astype(np.int32)),
                    ],
                    ["run", "places", "content", "start", "end"],
                )

    found = stored(
        docs.select("text", F.xxhash64("text").alias("content")).mapInArrow(
            runs, "run long, places long, content long, start int, end int"
        ),
        "passage-runs",
    )
    sent, settled = found.where("run IS NOT NULL"), found.where("run IS NULL")
    recurring = stored(sent.groupBy("run").agg(F.sum("places").alias("n")).where("n > 1").select("run"), "passage-recurring")
    # What a task met twice is settled already.
    single = sent.where("places = 1").join(recurring, "run", "left_semi")
    return settled.unionByName(single.select(found.columns)).select("content", "start", "end")


def recurring_words(docs: DataFrame) -> DataFrame:
    """Rows ``(content, removed)``: by text hash, the runs of words to remove."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected = size // (3 * REACH)
    found = repeated_hashes(docs.select("text").mapInArrow(_anchor_hashes, "hash long, more boolean"), expected)
    shared = docs.sparkSession.sparkContext.broadcast(found)
    # A text has fewer anchors than bytes, so the list has at most MOST_COMMON entries.
    common = common_anchors(docs, shared, max(COMMON, size // MOST_COMMON))

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = find_words(batch.column("text"))
                at, values = anchors(words, word_hashes(words))
                again = shared.value.may_repeat(mix(values)) & ~np.isin(mix(values), common)
                at, values = at[again], values[again]
                doc = np.searchsorted(words.first, at, side="right") - 1
                low = np.maximum(at - REACH + 1, words.first[doc])
                high = np.minimum(at + PASSAGE, words.first[doc + 1])
                data = words.data.tobytes()
                texts = pa.array([data[s:e] for s, e in zip(words.starts[low], words.ends[high - 1])], pa.binary())
                rows, settled = examples(texts, values, low)
                doc, start, end = doc[rows], (low - words.first[doc])[rows], (high - words.first[doc])[rows]
                origin = batch.column("origin").to_numpy()[doc]
                # Settled snippets are dealt out evenly, not by their anchor.
                spread = mix(origin.astype(np.uint64) * np.uint64(PASSAGE) + start.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(settled, spread, values[rows]).view(np.int64)),
                        batch.column("content").take(pa.array(doc)),
                        pa.array(origin),
                        pa.array(start.astype(np.int32)),
                        pa.array(end.astype(np.int32)),
                        pc.if_else(pa.array(settled), None, texts.take(pa.array(rows)).cast(pa.string())),
                    ],
                    ["anchor", "content", "origin", "start", "end", "words"],
                )

    removed = (
        docs.select("text", F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("origin"))
        .mapInArrow(snippets, "anchor long, content long, origin long, start int, end int, words string")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_locate_sorted, "content long, start int, end int")
    )
    if len(common):
        removed = removed.unionByName(common_passages(docs, common))
    return removed.groupBy("content").agg(F.collect_set(F.struct("start", "end")).alias("removed"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for text, removed in zip(batch.column("text").cast(pa.binary()), batch.column("removed")):
            words = (text.as_py() or b"").split()
            count = len(words)
            if removed.is_valid:
                keep = np.ones(count, dtype=bool)
                for run in removed.as_py():
                    keep[run["start"] : run["end"]] = False
                words = list(compress(words, keep.tolist()))
            rows["n_words"].append(count)
            rows["n_removed"].append(count - len(words))
            rows["kept"].append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rows["n_words"]), pa.array(rows["n_removed"]), pa.array(rows["kept"], pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occur elsewhere too.

    A word goes when a run of 35 words around it also starts at another place
    of the corpus, the same document included; all occurrences go, judged on
    the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``
    (the other words, joined by single spaces).  NULL texts have no words;
    of repeated rows nothing of passage length is left; an empty table gives
    no rows.
    """
    removed = stored(recurring_words(docs), "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
        .join(removed, "content", "left")
        .select("doc_id", "text", "removed")
        .mapInArrow(_cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
    )
