"""Helpers to compare job results with expected results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == int(value) and abs(value) < 1e15:
            return int(value)
        return float(f"{value:.9g}")
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def diff(got: Counter, want: Counter, limit: int = 8) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"unexpected {extra}\nmissing {missing}"


def _is_float(v) -> bool:
    return isinstance(v, float)


def rows_match(got_rows, want_rows, rel: float = 1e-7, abs_tol: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality where floats may differ within a tolerance.

    Rows are paired by their non-float values (ties in those are paired in
    sorted order); paired floats must agree within ``rel``/``abs_tol``.
    """
    got = [tuple(norm(v) for v in r) for r in got_rows]
    want = [tuple(norm(v) for v in r) for r in want_rows]
    if len(got) != len(want):
        return False, f"{len(got)} rows, expected {len(want)}\n" + diff(Counter(got), Counter(want))

    def key(row):
        return repr(tuple(None if _is_float(v) else v for v in row)), repr(row)

    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if _is_float(x) or _is_float(y):
                if x is None or y is None or isinstance(x, str) or isinstance(y, str):
                    if x != y:
                        return False, f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
