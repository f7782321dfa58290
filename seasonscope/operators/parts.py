"""Sales dealt out by series, so that a task's memory does not follow the table.

A task that aggregates or sorts keeps its rows in memory.  How many it gets
otherwise depends on how many fit in a part of the files or in the usual size
of a shuffle part, and well-compressed sales are millions of rows in either.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

#: Rows of a part, and the least number of parts of a table with more rows.
PART_ROWS, LEAST_PARTS = 1_000_000, 16
#: Up to so many parts Spark writes a shuffle straight to files, beyond it sorts
#: the rows in memory first.  Larger tables therefore get larger parts before more.
DIRECT_PARTS, MOST_ROWS = 200, 4_000_000


def part_count(rows: int) -> int:
    """Number of parts for a table of ``rows`` rows; 1 leaves it as it is."""
    if rows <= PART_ROWS:
        return 1
    parts = max(LEAST_PARTS, ceil(rows / PART_ROWS))
    return parts if parts <= DIRECT_PARTS else max(DIRECT_PARTS, ceil(rows / MOST_ROWS))


def in_parts(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, with all rows of a series in one part.

    Windows and aggregates over ``keys`` then need no further shuffle.
    """
    parts = part_count(rows)
    return df.repartition(parts, *keys) if parts > 1 else df
