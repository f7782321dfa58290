"""How strongly sales of a product group respond to the size of a discount."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the squared discounts below which item and week alone explain them.
ROUNDING = 1e-9
#: Tasks that share the items of one product group.
PARTS = 32

PARTIAL = "productgroup STRING, n_rows BIGINT, weeks ARRAY<STRING>, sums ARRAY<DOUBLE>"
RESPONSE = "productgroup STRING, n_rows BIGINT, response DOUBLE, uplift DOUBLE"


def _item_weeks(promo: DataFrame) -> DataFrame:
    """One row per item and week: rows ``n``, sums of the discount ``x`` and of
    the log sales ``y``, and of their products."""
    discount = F.when(F.col("pro_percent") > 1, F.col("pro_percent") / 100).otherwise(F.col("pro_percent"))
    rows = promo.where("qty > 0 AND pro_percent IS NOT NULL").select(
        "productgroup", "item", "yearweek", discount.alias("x"), F.ln("qty").alias("y")
    )
    return rows.groupBy("productgroup", "item", "yearweek").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
    )


def _whole_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in batches that never divide an item."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        cells = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        item = cells.groupby(["productgroup", "item"], dropna=False, sort=False).ngroup()
        last = item == item.iloc[-1]
        rest = cells[last]
        if not last.all():
            yield cells[~last]
    if rest is not None:
        yield rest


def _without_item_effects(cells: pd.DataFrame) -> tuple[int, list, np.ndarray]:
    """Number of rows, weeks, and products of the columns (week flags, discount,
    log sales) summed over items, each column taken as its difference from the
    item's mean."""
    item = cells.groupby("item", dropna=False, sort=False).ngroup().to_numpy()
    week, weeks = pd.factorize(cells["yearweek"], use_na_sentinel=False)
    n, x, y, xx, xy = cells[["n", "x", "y", "xx", "xy"]].to_numpy(float).T
    size = len(weeks)
    flags = np.zeros((item.max() + 1, size))
    flags[item, week] = n
    rows = np.bincount(item, n)
    shift = (np.bincount(item, y) / rows)[item]  # log sales start near 0, whatever the item's size
    discounts = np.bincount(item, x)
    means = np.stack([discounts / rows, np.zeros(len(rows))], axis=1)
    per_week = np.stack([np.bincount(week, x, size), np.bincount(week, y - n * shift, size)], axis=1)
    out = np.zeros((size + 1, size + 3))
    out[:size, :size] = np.diag(flags.sum(axis=0)) - flags.T @ (flags / rows[:, None])
    out[:size, size : size + 2] = per_week - flags.T @ means
    out[size, size : size + 2] = np.array([xx.sum(), (xy - x * shift).sum()]) - discounts @ means
    out[size, size + 2] = xx.sum()
    return int(n.sum()), [None if pd.isna(w) else w for w in weeks], out


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per product group of the task, whose arrays are as long as the
    calendar allows.  Rows come sorted, so one group is held at a time."""
    current, sums = None, None

    def row() -> pd.DataFrame:
        n, weeks, total = sums
        return pd.DataFrame({"productgroup": [current], "n_rows": [n], "weeks": [weeks], "sums": [total.ravel()]})

    for cells in _whole_items(batches):
        for group, own in cells.groupby("productgroup", dropna=False, sort=False):
            group, part = None if pd.isna(group) else group, _without_item_effects(own)
            if sums is not None and group != current:
                yield row()
                sums = None
            current, sums = group, part if sums is None else _merged([sums, part])
    if sums is not None:
        yield row()


def _merged(parts: list[tuple]) -> tuple:
    weeks = sorted({w for _, own, _ in parts for w in own}, key=lambda w: (w is None, w))
    at, size = {w: k for k, w in enumerate(weeks)}, len(weeks)
    total = np.zeros((size + 1, size + 3))
    for _, own, sums in parts:
        k = [at[w] for w in own]
        total[np.ix_([*k, size], [*k, size, size + 1, size + 2])] += sums
    return sum(n for n, _, _ in parts), weeks, total


def _solve(partials: pd.DataFrame) -> pd.DataFrame:
    parts = [
        (n, list(weeks), np.asarray(sums).reshape(len(weeks) + 1, len(weeks) + 3))
        for n, weeks, sums in zip(partials["n_rows"], partials["weeks"], partials["sums"])
    ]
    n, weeks, total = _merged(parts)
    size = len(weeks)
    between = total[:size, size : size + 2]
    left = total[size, size : size + 2] - between[:, 0] @ np.linalg.pinv(total[:size, :size], rcond=1e-10, hermitian=True) @ between
    response = left[1] / left[0] if left[0] > ROUNDING * total[size, size + 2] else None
    uplift = None if response is None else np.expm1(0.1 * response)
    return pd.DataFrame({"productgroup": [partials["productgroup"].iloc[0]], "n_rows": [n], "response": [response], "uplift": [uplift]})


def discount_response(promo: DataFrame) -> DataFrame:
    """Least-squares slope of log sales on the discount, per product group.

    Every item and every year-week has an effect of its own, so neither an
    item's size nor a busy week counts as response.  ``uplift`` is the gain
    from ten points of discount.  Both are NULL where item and week alone
    explain the discounts.

    Item effects are taken out item by item; what is left are sums over pairs
    of weeks.  Tasks add these up for their share of a group's items, so the
    final fit of a group reads at most ``PARTS`` small tables, whatever the
    number of sales rows.  Items pass through a task in sorted batches, so its
    memory doesn't grow with their number.
    """
    share = F.pmod(F.xxhash64("item"), F.lit(PARTS))
    dealt = _item_weeks(promo).repartition("productgroup", share).sortWithinPartitions("productgroup", "item")
    return dealt.mapInPandas(_add_up, PARTIAL).groupBy("productgroup").applyInPandas(_solve, RESPONSE)
