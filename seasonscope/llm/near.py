"""Near-duplicate groups: b-bit MinHash, bands, and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.components import connected_components
from seasonscope.llm.store import stored
from seasonscope.llm.words import BASE, find_words, mix, slices, window_hashes, word_hashes

SHINGLE = 5
#: Documents are linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Of 128 minima, every band of 4 gives a bucket.  Two documents of similarity
#: 0.75 share none of the 32 buckets in 5 of a million cases.
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
#: Low bits kept of each minimum.
BITS = 2
#: Estimates stray by 0.046 at similarity 0.75; pairs more than five times
#: that below it are not compared.
LEAST_ESTIMATE = 0.51
#: Minima of few shingles stray further, as their low bits agree or differ
#: together: two sets of at most so many are compared whatever the estimate.
FEW = 16
#: Documents of a cluster that one task compares with as many others.
BLOCK = 512
#: Shingles of the documents that one task compares with as many others.
BLOCK_SHINGLES = 4_000_000
#: Signatures of a bucket that one task compares with as many others.
SIGNED_BLOCK = 4096

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_FLIPS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles.

    A shingle is five words, A-Z lower-cased; a text with fewer words has
    them all as one; a text without words has none.
    """
    words = find_words(texts, lower=True)
    hashes = word_hashes(words)
    windows = window_hashes(hashes, SHINGLE)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= SHINGLE:
            sets.append(np.unique(windows[start : end - SHINGLE + 1]))
        else:
            sets.append(window_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 256):
        least = np.minimum(least, ((short[k : k + 256, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            minima = np.array([_minima(s) for s in sets]).reshape(-1, MINIMA)
            buckets = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_ROWS):
                buckets = mix(buckets * np.uint64(BASE) + minima[:, k::BAND_ROWS])
            low = (minima[:, :, None] >> np.arange(BITS, dtype=np.uint32)) & 1
            packed = np.packbits(low.reshape(len(sets), -1).astype(np.uint8), axis=1)
            digests = [b"".join(mix(s ^ np.uint64(c)).sum(dtype=np.uint64).tobytes() for c in (1, 2)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(buckets.ravel().view(np.int64))
                    ),
                    pa.array([x.tobytes() for x in packed], pa.binary()),
                ],
                ["doc_id", "n_shingles", "shingles", "buckets", "packed"],
            )


class _Forest:
    """Union-find over the documents of one comparison; equal codes start joined."""

    def __init__(self, codes: np.ndarray):
        _, first, own = np.unique(codes, return_index=True, return_inverse=True)
        self.parent = first[own]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILARITY * (len(both) - shared)


def _likely(packed: np.ndarray, sizes: np.ndarray, one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether rows ``one`` and ``others`` may be similar, by their signatures and numbers of shingles."""
    differ = packed[one] ^ packed[others]
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)  # the bits are kept in pairs
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 0.5**BITS
    few, many = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
    return (((equal - chance) / (1 - chance) >= LEAST_ESTIMATE) | (many <= FEW)) & (100 * few >= SIMILARITY * many)


def _links_of_buckets(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Links that join all rows of a bucket which likely pairs join."""
    packed = np.frombuffer(b"".join(rows.column("packed").to_pylist()), np.uint64).reshape(len(rows), -1)
    sizes = rows.column("n_shingles").to_numpy()
    bucket = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
    first = starts[bucket]
    with_first = _likely(packed, sizes, np.arange(len(rows)), first)
    found = [(first[with_first], np.flatnonzero(with_first))]
    # Mostly all are like the first.  In other buckets, follow the likely pairs from row to row.
    for b in np.unique(bucket[~with_first]).tolist():
        own = np.arange(starts[b], starts[b + 1] if b + 1 < len(starts) else len(rows))
        apart, reached = own[~with_first[own]], own[with_first[own]].tolist()
        while len(apart):
            if not reached:
                reached, apart = [int(apart[0])], apart[1:]
            at = reached.pop()
            near = _likely(packed, sizes, np.full(len(apart), at), apart)
            found.append((np.full(int(near.sum()), at), apart[near]))
            reached += apart[near].tolist()
            apart = apart[~near]
    a, b = (np.concatenate(x) for x in zip(*found))
    ids = rows.column("rep")
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a[a != b])), ids.take(pa.array(b[a != b]))], ["a", "b"])


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_links_of_buckets`` for rows sorted by bucket; a batch may end inside one."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "i", "j")])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
        if len(starts) > 1:
            yield _links_of_buckets(rows.slice(0, starts[-1]), starts[:-1])
        rest = rows.slice(starts[-1])
    if rest is not None and len(rest):
        yield _links_of_buckets(rest, np.zeros(1, np.int64))


def _candidates(classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all classes which likely pairs in one bucket join.

    Documents that share a bucket only through common boilerplate are told
    apart here by their signatures, so that no texts are fetched for them.  A
    large bucket is compared in pairs of blocks.
    """
    kind = classes.schema["rep"].dataType.simpleString()
    places = classes.select("rep", F.explode("buckets").alias("bucket"))
    blocks = F.ceil(F.count(F.lit(1)) / SIGNED_BLOCK).cast("int").alias("blocks")
    shared = stored(places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), blocks).where("n > 1").drop("n"), "near-buckets")
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(block, k).alias("i"), F.greatest(block, k).alias("j"))
    )
    return (
        places.join(shared, "bucket")
        .select("rep", "bucket", F.explode(meets).alias("pair"))
        .join(stored(classes.select("rep", "n_shingles", "packed"), "near-packed"), "rep")
        .select("bucket", "pair.i", "pair.j", "rep", "n_shingles", "packed")
        .repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
        .mapInArrow(_link_buckets, f"a {kind}, b {kind}")
    )


def link_block(docs: pa.Table) -> pa.Table:
    """Links that join all documents of a comparison which exact links join.

    Bit counts of the packed signatures, corrected for equal bits by chance,
    pick the pairs to compare, and pairs of few shingles are all compared; a pair
    that is joined already is passed over.
    Documents of one ``part`` are joined from the start.  A comparison of two
    blocks leaves out the pairs inside each.
    """
    docs = docs.combine_chunks()
    sets = [s for batch in docs.select(["text"]).to_batches() for part in slices(batch, "text") for s in shingle_sets(part.column("text"))]
    sizes = np.array([len(s) for s in sets])
    packed = np.frombuffer(b"".join(docs.column("packed").to_pylist()), np.uint8).reshape(len(sets), -1)
    block = docs.column("block").to_numpy()
    across = docs.column("i")[0].as_py() != docs.column("j")[0].as_py()
    ids = docs.column("rep").to_pylist()
    joined, found = _Forest(docs.column("part").combine_chunks().dictionary_encode().indices.to_numpy()), []
    for k in range(1, len(sets)):
        differ = np.unpackbits(packed[:k] ^ packed[k], axis=1).reshape(k, MINIMA, BITS).any(axis=2)
        equal = 1 - differ.mean(axis=1)
        chance = 0.5**BITS
        estimate = (equal - chance) / (1 - chance)
        few = np.maximum(sizes[:k], sizes[k]) <= FEW
        likely = ((estimate >= LEAST_ESTIMATE) | few) & (100 * np.minimum(sizes[:k], sizes[k]) >= SIMILARITY * np.maximum(sizes[:k], sizes[k]))
        if across:
            likely &= block[:k] != block[k]
        near = np.flatnonzero(likely)
        near = near[np.argsort(-estimate[near], kind="stable")]
        roots = joined.roots() if len(near) else None
        for other in near.tolist():
            if roots[other] != roots[k] and _similar(sets[other], sets[k]):
                found.append((ids[other], ids[k]))
                joined.parent[joined.root(k)] = joined.root(other)
                roots = joined.roots()
    kind = docs.schema.field("rep").type
    return pa.table({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})


def near_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to, its own included) and ``kept`` (the document is that
    one).  Documents with equal shingle sets are one class, whose smallest
    doc_id stands for it from then on, so copies make no pairs.  Classes that
    share a bucket and have like signatures are candidates; what they join
    is a cluster, and within clusters the links are confirmed on full
    shingle sets, in blocks of bounded size: first inside each block and with
    the cluster's smallest document, which joins most of a group of near
    copies, then between what is still apart.

    NULL and empty texts have no shingles and link with nothing.  Rows that
    repeat a doc_id are one document.  An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.select("doc_id", "text").mapInArrow(
            _sign, f"doc_id {kind}, n_shingles long, shingles binary, buckets array<long>, packed binary"
        ),
        "near-signatures",
    )
    classes = stored(
        signed.where("n_shingles > 0")
        .groupBy("shingles")
        .agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "buckets", "packed")]),
        "near-classes",
    )
    clusters = connected_components(_candidates(classes))
    linked = _confirm(docs, classes, clusters).withColumnRenamed("node", "rep")
    groups = stored(
        classes.select("shingles", "rep")
        .join(linked, "rep", "left")
        .select("shingles", F.coalesce("component", "rep").alias("group")),
        "near-groups",
    )
    component = F.coalesce("group", "doc_id")
    return signed.join(groups, "shingles", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"),
        (F.col("n_shingles") == 0).__or__(F.col("doc_id").eqNullSafe(component)).alias("kept"),
    )


def _blocks(rows, shingles):
    """Number of blocks for so many documents with so many shingles in total."""
    return F.ceil(F.greatest(rows / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def _confirm(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` of what exact links join within the clusters."""
    members = clusters.select(F.col("node").alias("rep"), F.col("component").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("rep"), "cluster").distinct())
    members = stored(members.join(classes.select("rep", "n_shingles"), "rep"), "near-members")
    blocks = _blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks")
    sizes = stored(members.groupBy("cluster").agg(blocks), "near-sizes")
    inside = _inside_blocks(members.join(sizes, "cluster"))
    joined = connected_components(stored(_compare(docs, classes, inside), "near-links"))
    apart = stored(_between_parts(members.join(sizes.where("blocks > 1"), "cluster"), joined), "near-apart")
    if apart.isEmpty():
        return joined
    links = stored(_compare(docs, classes, apart), "near-links")
    return connected_components(links.unionByName(joined.select(F.col("component").alias("a"), F.col("node").alias("b"))))


def _inside_blocks(members: DataFrame) -> DataFrame:
    """Each document meets its own block; the cluster's smallest meets all blocks."""
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = F.when(F.col("rep") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    pairs = F.transform(met, lambda k: F.struct(k.alias("i"), k.alias("j")))
    return members.select("rep", "cluster", F.col("rep").alias("part"), block.alias("block"), pairs.alias("pairs"))


def _between_parts(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Comparisons left in clusters that are not one part yet.

    The documents of a cluster's largest part need not meet each other again.
    They have the first blocks and meet the blocks of all other documents,
    which also meet among themselves.  So the work grows with the size of the
    cluster times the number of documents outside its largest part.
    """
    parts = stored(
        members.join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
            "rep", "cluster", "n_shingles", F.coalesce("component", "rep").alias("part")
        ),
        "near-parts",
    )
    counts = parts.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("shingles"))
    largest = (
        counts.groupBy("cluster")
        .agg(
            F.max(F.struct("rows", "part", "shingles")).alias("most"),
            F.sum("rows").alias("rows"),
            F.sum("shingles").alias("shingles"),
        )
        .where("rows > most.rows")
        .select(
            "cluster",
            F.col("most.part").alias("main"),
            _blocks(F.col("most.rows"), F.col("most.shingles")).alias("first"),
            _blocks(F.col("rows") - F.col("most.rows"), F.col("shingles") - F.col("most.shingles")).alias("others"),
        )
    )
    outside = F.col("part") != F.col("main")
    spread = F.xxhash64("rep")
    block = F.when(outside, F.col("first") + F.pmod(spread, F.col("others"))).otherwise(F.pmod(spread, F.col("first")))
    met = F.sequence(F.when(outside, 0).otherwise(F.col("first")), F.col("first") + F.col("others") - 1)
    pairs = F.transform("met", lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    return (
        parts.join(stored(largest, "near-largest"), "cluster")
        .select("rep", "cluster", "part", block.cast("int").alias("block"), met.alias("met"))
        .select("rep", "cluster", "part", "block", pairs.alias("pairs"))
    )


def _compare(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """Exact links between ``members`` that meet in a pair ``(i, j)`` of blocks."""
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(members, "rep").dropDuplicates(["rep"])
    compared = (
        texts.join(classes.select("rep", "packed"), "rep")
        .select("cluster", "rep", "text", "packed", "part", "block", F.explode("pairs").alias("pair"))
        .select("*", "pair.i", "pair.j")
        .drop("pair")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return compared.groupBy("cluster", "i", "j").applyInArrow(link_block, f"a {kind}, b {kind}")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay: one of each near-duplicate group, all columns kept."""
    gone = stored(near_groups(docs).where("NOT kept").select("doc_id").distinct(), "near-dropped")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
