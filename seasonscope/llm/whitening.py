"""Whiten embeddings with covariances recovered from exact variances alone.

Entries become whole numbers first, so that all sums are exact whatever the
partitioning.  The covariance of two dimensions follows from variances by
polarisation: var(a + b) - var(a) - var(b) is twice the covariance of a and b.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.store import stored

#: Larger whole numbers are cut to this limit, so that their squares still add up exactly.
LARGEST = 1 << 53
EXACT = pa.decimal128(38, 0)


def quantised(vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a usable vector, and those vectors as ``floor(scale * entry)``.

    A vector is usable if neither it nor an entry is NULL, NaN or infinite.
    """
    rows = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    kept = vectors.take(pa.array(rows))
    lengths = np.diff(kept.offsets.to_numpy()) if len(kept) else np.zeros(0, np.int64)
    flat = kept.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    ends = np.cumsum(lengths)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.clip(np.floor(scale * flat), -LARGEST, LARGEST)
    whole[~np.isfinite(flat)] = 0
    usable = bad[ends] == bad[ends - lengths]
    return rows[usable], [whole[e - n : e].astype(np.int64) for e, n in zip(ends[usable], lengths[usable])]


def distinct_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Every distinct quantised vector once, as little-endian 64-bit numbers ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {x.tobytes() for x in quantised(batch.column(0), scale)[1]}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary())], ["x"])

    return vectors.mapInArrow(run, "x binary").distinct()


def _sums(fit: DataFrame, measure) -> list[int]:
    """Exact sums over the fit list of what ``measure`` gives for a matrix of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = np.frombuffer(b"".join(batch.column("x").to_pylist()), "<i8").reshape(len(batch), -1)
                own = measure(x).astype(object)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([int(v) for v in total], EXACT)], ["k", "total"]
            )

    rows = fit.mapInArrow(run, "k int, total decimal(38,0)").groupBy("k").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def _squares_of_sums(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Per dimension and pair of dimensions, the sum of squared centred values of
    their sum; then the centred sums themselves."""
    a = x - centre
    if 4 * len(a) * float(np.abs(a).max()) ** 2 >= 2**62:
        a = a.astype(object)  # whole numbers of any size
    pairs = [((a[:, i:] + a[:, i : i + 1] * (np.arange(i, a.shape[1]) > i)) ** 2).sum(axis=0) for i in range(a.shape[1])]
    return np.concatenate([*pairs, a.sum(axis=0)])


def covariances(sums: list[int], n: int, dimensions: int) -> np.ndarray:
    """The covariance matrix (divisor ``n``) from ``_squares_of_sums`` added up.

    All differences are taken between whole numbers; only the last division rounds.
    """
    squares, first = iter(sums), sums[-dimensions:]
    spread = {}  # n squared times the variance of a dimension or of a sum of two
    for i in range(dimensions):
        for j in range(i, dimensions):
            mean = first[i] + (first[j] if j > i else 0)
            spread[i, j] = n * next(squares) - mean * mean
    out = np.zeros((dimensions, dimensions))
    for (i, j), both in spread.items():
        out[i, j] = out[j, i] = both / n**2 if i == j else (both - spread[i, i] - spread[j, j]) / (2 * n**2)
    return out


@dataclass(frozen=True)
class Whitening:
    """How quantised vectors turn into uncorrelated components of variance 1."""

    n: int
    sums: tuple[int, ...]  # per dimension, over the fit list
    directions: np.ndarray  # a column per component, over the root of its variance
    explained: tuple[float, ...]

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.directions

    def deviation(self, x: np.ndarray) -> list[int]:
        """Exact sums over dimensions of ``(n * x - sum) ** 2``."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if x.shape[1] * most * most < 2**63 else object
        away = self.n * x.astype(kind) - np.array(self.sums, kind)
        return (away * away).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, scale: int, components: int) -> tuple[Whitening | None, DataFrame]:
    """Learn from every distinct vector of the commonest length; also returns that fit list."""
    fit = stored(distinct_vectors(vectors, scale), "whitening-vectors")
    lengths = fit.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if lengths is None or not lengths.bytes:
        return None, fit
    fit = fit.where(F.octet_length("x") == lengths.bytes)
    n, dimensions = lengths["count"], lengths.bytes // 8
    sums = _sums(fit, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() > 2**40 else x.sum(axis=0))
    centre = np.array([round(s / n) for s in sums], np.int64)
    variances, directions = np.linalg.eigh(
        covariances(_sums(fit, lambda x: _squares_of_sums(x, centre)), n, dimensions)
    )
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(variances.sum())
    order = order[variances[order] > total * dimensions * np.finfo(float).eps]
    return (
        Whitening(
            n, tuple(sums), directions[:, order] / np.sqrt(variances[order]), tuple((variances[order] / total).tolist())
        ),
        fit,
    )


def identity_error(model: Whitening, fit: DataFrame) -> float:
    """Largest difference between the whitened fit list's covariance and the identity."""
    size = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), "<i8").reshape(len(batch), len(model.sums))
            own = model.project(x)
            total += np.vstack([own.T @ own, own.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["k", "total"])

    rows = fit.mapInArrow(run, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
    total = np.array([r.total for r in sorted(rows)]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max())


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Project every vector on the leading components, each with variance 1.

    Returns per usable row and component ``key, component`` (from 1, by falling
    variance), ``n`` (distinct vectors learned from), ``deviation`` (n squared
    times the squared distance from the mean, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (of the whitened covariance, one value).

    Rows are left out whose vector is NULL, has NULL, NaN or infinite entries,
    or another length than most.  Repeated vectors are learned from once and
    reported each.  Components without variance do not exist, so a table
    without two distinct vectors gives no rows, like an empty one.
    """
    kind = table.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    model, fit = fit_whitening(table.select(vector), scale, components)
    if model is None or not model.explained:
        return table.sparkSession.createDataFrame([], schema)
    error, size = identity_error(model, fit), len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = quantised(batch.column(1), scale)
            right = [k for k, x in enumerate(vectors) if len(x) == len(model.sums)]
            if not right:
                continue
            x, m = np.stack([vectors[k] for k in right]), len(right)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(rows[right], size))),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * size, model.n, np.int64)),
                    pa.array(model.deviation(x), EXACT).take(pa.array(np.repeat(np.arange(m), size))),
                    pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.explained, m)),
                    pa.array(np.full(m * size, error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return table.select(key, vector).mapInArrow(run, schema)
