"""Comparing a Spark result with expected rows as multisets, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(value, decimal.Decimal):
            return round(float(value), digits) + 0.0
    except ImportError:
        pass
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, digits: int = 9, rel: float = 1e-9):
    """Multiset equality; doubles compared after rounding to ``digits`` significant places."""

    def key(row):
        out = []
        for v in row:
            v = _norm(v, 12)
            if isinstance(v, float) and v != 0:
                mag = math.floor(math.log10(abs(v)))
                v = round(v, digits - 1 - mag) + 0.0
            out.append(v)
        return tuple(out)

    a = Counter(key(r) for r in actual)
    e = Counter(key(r) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"rows differ: {sum((e - a).values())} missing, "
                             f"{sum((a - e).values())} extra\nmissing: {missing}\nextra: {extra}")
