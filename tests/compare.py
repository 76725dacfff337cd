"""Multiset comparison of two result tables, tolerant of floating-point noise."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v, sig: int):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        if v == 0:
            return 0.0
        return float(f"{float(v):.{sig}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, sig) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, sig: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, sig) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, sig: int = 9, rel: float = 1e-8) -> None:
    """Same columns (by position), same rows as a multiset; floats agree to ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(rows_of(actual, sig), key=_key)
    e = sorted(rows_of(expected, sig), key=_key)
    bad = 0
    first = None
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= rel * max(abs(x), abs(y)):
                continue
            bad += 1
            if first is None:
                first = (ra, re_)
            break
    assert bad == 0, f"{bad} rows differ; first: {first}"
