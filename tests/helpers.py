"""Shared test helpers: multiset comparison that treats NaN as a value."""

import math
from collections import Counter


def norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def bag(rows, columns=None):
    """Rows as a multiset of tuples (NaN comparable)."""
    out = Counter()
    for r in rows:
        named = columns and hasattr(r, "asDict")
        values = [r[c] for c in columns] if named else list(r)
        out[tuple(norm(v) for v in values)] += 1
    return out


def assert_same_rows(df, expected_rows, columns=None):
    columns = columns or df.columns
    got = bag(df.collect(), columns)
    want = bag(expected_rows, columns)
    assert got == want, (sum(got.values()), sum(want.values()), list((got - want).items())[:5], list((want - got).items())[:5])
