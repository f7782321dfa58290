"""Series windows that stay bounded per task, however long a series is.

A window partitioned by series sends each series to one task.  Weekly series
are short, but one store-product can carry a large share of all rows (a
catch-all key, a week re-sent many times), and that series would then be
sorted and scanned by a single task.  ``evaluate_series`` counts rows per
series first (a map-side aggregate) and sends only the few series above
``hot_rows`` through block evaluation:

1. Identical rows are counted, not moved: rows are aggregated to
   ``(series, time, value, copies)``, combined map-side before any shuffle.
2. Positions come from running sums over those counts, first per series over
   its weeks (at most one entry per calendar week) and then within a week over
   its distinct values, so no window ever sees one row per copy.
3. Each run of copies is cut at block boundaries (``block_rows`` positions);
   a block also receives the ``halo`` rows on either side of it, so that
   every frame of width up to ``halo`` around an owned row is complete.
4. The pieces are shuffled by ``(series, block)`` and only then expanded into
   rows, so the expansion of a long run is spread over many tasks.
5. The window chain runs per ``(series, block)``; halo rows are dropped after.

Every task sees at most ``block_rows + 2 * halo`` rows of a series.  The
input must consist of the series keys, time and value only: rows are rebuilt
from their counts, which is exact when no other column exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.operators.parts import in_parts
from seasonscope.operators.series import SERIES_ROWS, SeriesSpec, positioned

BLOCK = "__block"
OWN = "__own"


@dataclass(frozen=True)
class SeriesLayout:
    """When and how long series are split.

    ``hot_rows``        a series with more rows is evaluated in blocks;
    ``block_rows``      positions per block;
    ``max_hot_series``  with more hot series than this, every series is
                        evaluated in blocks instead of listing the hot ones.
    """

    hot_rows: int = 2_000_000
    block_rows: int = 500_000
    max_hot_series: int = 10_000


DEFAULT_LAYOUT = SeriesLayout()

# Session settings that override the layout: ``hotRows`` (0 turns the check
# off for data whose series are known to be short), ``blockRows`` and
# ``maxHotSeries``.
HOT_ROWS_CONF = "seasonscope.series.hotRows"
BLOCK_ROWS_CONF = "seasonscope.series.blockRows"
MAX_HOT_CONF = "seasonscope.series.maxHotSeries"


def session_layout(df: DataFrame, layout: SeriesLayout) -> SeriesLayout:
    """``layout`` with any values set in the session applied."""
    conf = df.sparkSession.conf

    def pick(key: str, default: int) -> int:
        value = conf.get(key, None)
        return default if value in (None, "") else int(value)

    return SeriesLayout(
        hot_rows=pick(HOT_ROWS_CONF, layout.hot_rows),
        block_rows=pick(BLOCK_ROWS_CONF, layout.block_rows),
        max_hot_series=pick(MAX_HOT_CONF, layout.max_hot_series),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def hot_series(df: DataFrame, spec: SeriesSpec, hot_rows: int, limit: int) -> tuple[int, list[tuple]]:
    """Rows of all series, and the keys of those with more than ``hot_rows``, at most ``limit`` of them.

    Counting is a partial aggregate over the key columns only; at most
    ``limit`` keys reach the driver.
    """
    counts = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("__rows"))
    rows, longest = counts.agg(F.sum("__rows"), F.max("__rows")).first()
    if (longest or 0) <= hot_rows:
        return rows or 0, []
    hot = counts.where(F.col("__rows") > F.lit(hot_rows)).select(*spec.keys).limit(limit)
    return rows, [tuple(r) for r in hot.collect()]


def block_positions(df: DataFrame, spec: SeriesSpec, halo: int, block_rows: int) -> DataFrame:
    """The rows of ``df`` with global ``pos``, series row count, ``__block``
    and ``__own``, plus halo copies of the rows near block edges (``__own``
    false), partitioned by ``(series, block)``."""
    if halo >= block_rows:
        raise ValueError("halo must be smaller than block_rows")
    keys, t, v = list(spec.keys), spec.time, spec.value
    copies = df.groupBy(*keys, t, v).agg(F.count(F.lit(1)).alias("__c"))

    weeks = copies.groupBy(*keys, t).agg(F.sum("__c").alias("__wc"))
    by_time = Window.partitionBy(*keys).orderBy(F.col(t).asc_nulls_first())
    weeks = weeks.withColumns(
        {
            "__week_start": F.coalesce(
                F.sum("__wc").over(by_time.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
            SERIES_ROWS: F.sum("__wc").over(
                by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    ).drop("__wc")
    wk = weeks.withColumnsRenamed({c: f"__w_{c}" for c in (*keys, t)})
    on = reduce(lambda a, b: a & b, [copies[c].eqNullSafe(wk[f"__w_{c}"]) for c in (*keys, t)])
    runs = copies.join(wk, on).drop(*[f"__w_{c}" for c in (*keys, t)])

    by_value = Window.partitionBy(*keys, t).orderBy(F.col(v).asc_nulls_first())
    runs = runs.withColumn(
        "__start",
        (
            F.col("__week_start")
            + F.coalesce(
                F.sum("__c").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            )
        ).cast("long"),
    ).withColumn("__end", F.col("__start") + F.col("__c") - F.lit(1))

    b = F.lit(block_rows).cast("long")
    pieces = runs.withColumn(
        BLOCK, F.explode(F.sequence(F.floor(F.col("__start") / b), F.floor(F.col("__end") / b)))
    )
    lo = F.col(BLOCK) * b
    hi = (F.col(BLOCK) + 1) * b - 1
    a = F.greatest(F.col("__start"), lo)
    e = F.least(F.col("__end"), hi)
    targets = F.array(
        F.struct(F.col(BLOCK).alias("blk"), F.lit(True).alias("own"), a.alias("a"), e.alias("e")),
        F.struct(
            (F.col(BLOCK) - 1).alias("blk"),
            F.lit(False).alias("own"),
            a.alias("a"),
            F.least(e, lo + F.lit(halo - 1)).alias("e"),
        ),
        F.struct(
            (F.col(BLOCK) + 1).alias("blk"),
            F.lit(False).alias("own"),
            F.greatest(a, hi - F.lit(halo - 1)).alias("a"),
            e.alias("e"),
        ),
    )
    kept = F.filter(targets, lambda x: (x["blk"] >= 0) & (x["a"] <= x["e"]))
    spans = pieces.select(*keys, t, v, SERIES_ROWS, F.explode(kept).alias("__p")).select(
        *keys,
        t,
        v,
        SERIES_ROWS,
        F.col("__p.blk").alias(BLOCK),
        F.col("__p.own").alias(OWN),
        F.col("__p.a").alias("__a"),
        F.col("__p.e").alias("__e"),
    )
    # Shuffle the compact spans, then expand them into rows on the receiving side.
    spread = spans.repartition(*keys, BLOCK)
    return spread.withColumn("pos", F.explode(F.sequence("__a", "__e"))).drop("__a", "__e")


def evaluate_series(
    df: DataFrame,
    spec: SeriesSpec,
    build: Callable[[DataFrame, SeriesSpec], DataFrame],
    halo: int,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    with_pos: bool = True,
) -> DataFrame:
    """Apply ``build`` to every series of ``df``.

    ``build(rows, spec)`` receives rows carrying ``pos`` and the series row
    count and adds window columns; its frames must reach at most ``halo``
    rows from the current row and it must take the series from ``spec``
    (which, for split series, adds the block to the partition keys).
    Ordinary series use one window partitioned by series, in parts of bounded size; series above
    ``layout.hot_rows`` are evaluated in blocks, and with more than
    ``layout.max_hot_series`` of them every series is.  The session settings
    ``seasonscope.series.hotRows``, ``.blockRows`` and ``.maxHotSeries``
    override the layout.  Inputs with columns beyond the keys, time and
    value always take the plain path, since block evaluation rebuilds rows
    from those columns alone.
    """
    cols = [*spec.keys, spec.time, spec.value]
    layout = session_layout(df, layout)
    pos = "pos" if with_pos else None
    if sorted(df.columns) != sorted(cols) or layout.hot_rows <= 0:
        return build(positioned(df, spec, pos), spec)
    rows, hot = hot_series(df, spec, layout.hot_rows, layout.max_hot_series + 1)
    if not hot:
        return build(positioned(in_parts(df, spec.keys, rows), spec, pos), spec)
    blocked = SeriesSpec(keys=(*spec.keys, BLOCK), time=spec.time, value=spec.value, position="pos")

    def in_blocks(rows: DataFrame) -> DataFrame:
        spans = block_positions(rows, spec, halo, layout.block_rows)
        return build(spans, blocked).where(F.col(OWN)).drop(BLOCK, OWN)

    if len(hot) > layout.max_hot_series:
        return in_blocks(df)
    schema = df.select(*spec.keys).schema
    hot_keys = df.sparkSession.createDataFrame(hot, schema)
    on = _null_safe_on(df, hot_keys, spec.keys)
    ordinary = df.join(F.broadcast(hot_keys), on, "left_anti")
    long_series = df.join(F.broadcast(hot_keys), on, "left_semi")
    plain = build(positioned(in_parts(ordinary, spec.keys, rows), spec, pos), spec)
    split = in_blocks(long_series)
    return plain.unionByName(split.select(*plain.columns))
