"""Helpers for comparing DataFrames with expected rows."""

from collections import Counter


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC regardless of the session time zone."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected):
    actual = Counter(actual)
    expected = Counter(map(tuple, expected))
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
