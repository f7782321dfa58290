"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.5e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(values) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in values]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9, ordered=False):
    a = rows_of(spark_rows)
    b = rows_of(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def frame_rows(df: pd.DataFrame) -> list[tuple]:
    return list(df.itertuples(index=False, name=None))
