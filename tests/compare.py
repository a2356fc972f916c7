"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

EPOCH = dt.datetime(1970, 1, 1)


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return ("map", *sorted((repr(norm(k)), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _without_names(v):
    """Structs come from DuckDB as dictionaries; Spark rows hold only the values, in the same order."""
    if isinstance(v, dict):
        return tuple(_without_names(x) for x in v.values())
    return [_without_names(x) for x in v] if isinstance(v, list) else v


def rows_of_duck(con, sql: str) -> list[tuple]:
    result = con.sql(sql)
    maps = ["MAP(" in str(t) for t in result.types]
    return [tuple(norm(x if is_map else _without_names(x)) for x, is_map in zip(r, maps)) for r in result.fetchall()]


def _numeric_equal(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]):
    cg, cw = Counter(map(repr, got)), Counter(map(repr, want))
    if cg == cw:
        return
    # Fall back to a tolerant, order-insensitive comparison for floats.
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key = lambda r: repr(tuple(round(x, 4) if isinstance(x, float) else x for x in r))
    gs, ws = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(gs, ws):
        assert len(g) == len(w) and all(_numeric_equal(a, b) for a, b in zip(g, w)), (g, w)
