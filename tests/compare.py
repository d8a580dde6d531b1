"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from datetime import datetime

import pandas as pd

from tests.brute import naive_utc


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime)):
        return naive_utc(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def spark_rows(df, cols=None) -> list[dict]:
    cols = cols or df.columns
    return [{c: norm(r[c]) for c in cols} for r in df.select(*cols).collect()]


def frame_rows(pdf: pd.DataFrame, cols) -> list[dict]:
    return [{c: norm(r[c]) for c in cols} for r in pdf[cols].to_dict("records")]


def same(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_keyed_equal(actual: list[dict], expected: list[dict], key, tol=1e-9):
    key = [key] if isinstance(key, str) else list(key)
    ka = {tuple(r[k] for k in key): r for r in actual}
    ke = {tuple(r[k] for k in key): r for r in expected}
    assert len(ka) == len(actual), "duplicate keys in actual rows"
    assert set(ka) == set(ke), f"keys differ: only actual {list(set(ka) - set(ke))[:5]}, only expected {list(set(ke) - set(ka))[:5]}"
    bad = []
    for k, e in ke.items():
        a = ka[k]
        for c in e:
            if not same(a[c], e[c], tol):
                bad.append((k, c, a[c], e[c]))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"


def canon(v, tol_digits=9):
    if isinstance(v, float):
        return round(v, tol_digits)
    if isinstance(v, list):
        return tuple(canon(x, tol_digits) for x in v)
    return v


def assert_multiset_equal(actual: list[dict], expected: list[dict]):
    def key(r):
        return tuple(sorted((k, repr(canon(v))) for k, v in r.items()))

    from collections import Counter

    ca, ce = Counter(map(key, actual)), Counter(map(key, expected))
    assert ca == ce, f"only actual: {list((ca - ce).elements())[:3]}; only expected: {list((ce - ca).elements())[:3]}"
