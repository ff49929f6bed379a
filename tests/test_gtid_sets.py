import random
from itertools import product

import pytest

from rowtide.functions import gtid
from rowtide.operators import gtid_sets
from tests.brute_force import gtids as by_hand
from tests.builders.tables import create_table_df
from tests.comparing import assert_rows, collect_rows

U = "0a000000-0000-0000-0000-000000000001"
V = "0b000000-0000-0000-0000-000000000002"


def spelt(text):
    return text and text.replace("U", U).replace("V", V).replace("W", U.upper())


def create_reports_df(spark, *texts):
    return create_table_df(
        spark,
        "gtid_reports",
        [{"set_id": n, "gtid_set": spelt(text)} for n, text in enumerate(texts)],
    )


def test_canonicalizes_gtid_sets(spark):
    cases = {
        "": "",
        ",\n,": "",
        "U:1-191": "U:1-191",
        "U:1-191:192-199": "U:1-199",
        "U:1-191:193-199": "U:1-191:193-199",
        "U:1-191:193-199:1000-1033": "U:1-191:193-199:1000-1033",
        "U:1-191:192-199:1000-1033:1035-1036:1038-1039": "U:1-199:1000-1033:1035-1036:1038-1039",
        "V:7,\nW:5-9,U:1-6:20": "U:1-9:20-20,V:7-7",
        f"U:0-{2**63 - 1}:{2**63 - 1}": f"U:0-{2**63 - 1}",
        **dict.fromkeys(
            [
                None,
                "U",
                "U:",
                "U:2-1",
                "U:1, V:1",
                "U:1-2-3",
                "U:+1",
                "U:١",
                f"U:{2**63}",
                "x:1",
            ]
        ),
    }
    result_df = gtid_sets.canonicalize_sets(create_reports_df(spark, *cases)).select(
        "set_id", "canonical_set"
    )
    assert_rows(result_df, enumerate(map(spelt, cases.values())))


@pytest.mark.parametrize("times_applied", [1, 2])
def test_applies_add_and_put_edits_idempotently(spark, times_applied):
    cases = [
        ("U:3-5", ["U:2", "U:4", "U:5", "U:7", "V:9", "U:0"], "U:0-0:2-5:7-7,V:9-9"),
        ("U:3-4:6-7", ["W:5"], "U:3-7"),
        ("U:1-191", ["=U:1-190"], "U:1-190"),
        ("U:1,V:1", ["U:9", "=U:20-30", "=W:4:5", "U:6", "U:7-8"], "U:4-6,V:1-1"),
    ]
    edits = [
        (set_id, text) for set_id, (_, texts, _) in enumerate(cases) for text in texts
    ]
    updates = [
        {
            "update_id": n,
            "set_id": set_id,
            "update_kind": "put" if "=" in text else "add",
            "gtid_text": spelt(text.lstrip("=")),
        }
        for n, (set_id, text) in enumerate(edits)
    ]
    sets_df = gtid_sets.parse_valid_reports(
        create_reports_df(spark, *(initial for initial, _, _ in cases))
    )
    validated_edits_df = gtid_sets.validate_edits(
        create_table_df(spark, "gtid_updates", updates), sets_df
    ).cache()
    intervals_df = gtid_sets.explode_intervals(sets_df)
    for _ in range(times_applied):
        intervals_df = spark.createDataFrame(
            gtid_sets.apply_edits(intervals_df, validated_edits_df).toArrow()
        )
    assert_rows(
        intervals_df,
        [
            (n, *interval)
            for n, (_, _, expected) in enumerate(cases)
            for interval in by_hand.parse_set(spelt(expected))
        ],
    )


def test_set_operations_match_python_sets(spark):
    rng = random.Random(3)

    def generate_set():
        return {
            (server, n)
            for server in (U, V)
            for n in range(60)
            if rng.random() < rng.choice((0, 0.4, 0.9))
        }

    def to_text(members):
        return by_hand.format_gtid_set((server, n, n) for server, n in members)

    pairs = [(set(), set()), *((generate_set(), generate_set()) for _ in range(60))]
    serialized_pairs = [
        [",".join(f"{server}:{n}" for server, n in members) for members in pair]
        for pair in pairs
    ]
    sets_df = spark.createDataFrame(serialized_pairs, "a STRING, b STRING").selectExpr(
        *(f"{gtid.parse_set(column)} AS {column}" for column in "ab")
    )
    results = collect_rows(
        sets_df,
        gtid.format_set(gtid.union("a", "b")),
        gtid.format_set(gtid.difference("a", "b")),
        gtid.transaction_count("a"),
        f"filter(sequence(0, 61), n -> {gtid.contains('a', repr(V), 'n')})",
    )
    assert results == [
        (
            to_text(a | b),
            to_text(a - b),
            len(a),
            sorted(n for server, n in a if server == V),
        )
        for a, b in pairs
    ]
