"""Check that the block-wise operations match a single window partitioned by key."""

import pytest

from rowtide.operators.ordered import (
    Ordering,
    as_of_join,
    join_by_block,
    with_previous,
    with_running_total,
)
from tests.comparing import assert_rows, collect_rows

ASCENDING = Ordering("block", ("place",))
parametrize_directions = pytest.mark.parametrize(
    ("ordering", "direction"), [(ASCENDING, "ASC"), (ASCENDING.reversed(), "DESC")]
)


@pytest.fixture
def rows(spark):
    """Skewed input with a third of the rows on one key. Blocks have one to many rows, and some have only null values."""
    value_expr = "if(pmod(hash(id), 9) = 0, id, NULL)"
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id, 1), 40)) AS key",
        "int(sqrt(id)) AS block",
        "id AS place",
        f"{value_expr} AS value",
    )


@parametrize_directions
def test_running_total_matches_window_sum(rows, ordering, direction):
    totals_df = with_running_total(
        rows, ["key"], ordering, "total", "coalesce(value, -1)"
    )
    expected = collect_rows(
        rows,
        "place",
        f"sum(coalesce(value, -1)) OVER (PARTITION BY key ORDER BY place {direction})",
    )
    assert_rows(totals_df.select("place", "total"), expected)


@parametrize_directions
def test_with_previous_matches_window_lag(rows, ordering, direction):
    expected = collect_rows(
        rows, "place", f"lag(value) OVER (PARTITION BY key ORDER BY place {direction})"
    )
    assert_rows(
        with_previous(rows, ["key"], ordering, "earlier", "value").select(
            "place", "earlier"
        ),
        expected,
    )


@parametrize_directions
def test_as_of_join_matches_latest_strictly_earlier_row(rows, ordering, direction):
    window_spec = f"PARTITION BY key ORDER BY place {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    joined_df = as_of_join(
        rows.drop("value"), rows.filter("value IS NOT NULL"), ["key"], ordering
    )
    assert_rows(
        joined_df.select("place", "value"),
        collect_rows(rows, "place", f"last(value, true) OVER ({window_spec})"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_block_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(30).selectExpr("id DIV 2 AS key", "id AS found")
    expected = collect_rows(rows.join(lookup_df, "key", how), "place", "found")
    assert_rows(
        join_by_block(rows, lookup_df, ["key"], "block", how).select("place", "found"),
        expected,
    )
