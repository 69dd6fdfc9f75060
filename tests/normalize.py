"""Row normalisation for comparing Spark results with plain-Python ones."""

import datetime
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def same_rows(df, cols, expected):
    got = Counter(norm(tuple(r[c] for c in cols)) for r in df.collect())
    exp = Counter(norm(tuple(e)) for e in expected)
    extra, missing = list((got - exp).elements())[:3], list((exp - got).elements())[:3]
    assert got == exp, f"extra={extra} missing={missing}"
