"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from contextlib import redirect_stdout
from io import StringIO
from numbers import Real
from threading import Lock

# stdout is shared by all threads, so only one may redirect it at a time.
_STDOUT_LOCK = Lock()


def _sort_key(row):
    """Build a sort key for mixed types in which floating-point noise only breaks ties."""

    def normalize(value, decimals):
        if isinstance(value, Real):
            return 1, round(float(value), decimals)
        if isinstance(value, (list, tuple)):
            return 2, [normalize(item, decimals) for item in value]
        return (0, 0) if value is None else (3, str(value))

    return normalize(row, 4), normalize(row, 15)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that rows match in any order, including duplicates. DataFrames are collected first."""
    actual, expected = (
        [tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)]
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*actual)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)

    def exact_columns_first(row):
        return _sort_key([row[index] for index in column_order])

    actual.sort(key=exact_columns_first)
    expected.sort(key=exact_columns_first)
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:3]}"


def get_physical_plan(df):
    """Return the physical plan printed by ``df.explain()``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
