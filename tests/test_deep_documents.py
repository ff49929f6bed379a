"""Tests for JSON values nested far beyond the depth limit of a recursive parser."""

import struct

import pytest

from rowtide.codec.documents import document_text, count_nodes_by_path
from rowtide.operators.documents import profile_json_paths, with_documents
from tests.builders.tables import create_table_df
from tests.comparing import collect_rows

NESTING_DEPTH = 20_000


def build_nested_json_text(inner_json, depth=NESTING_DEPTH):
    return "[" * depth + inner_json + "]" * depth


def build_nested_json_binary(depth=NESTING_DEPTH):
    """Build binary JSON of nested single-element arrays in the large format, with an empty array innermost."""
    headers = (
        struct.pack("<IIBI", 1, 13 * inner_depth + 8, 3, 13)
        for inner_depth in range(depth - 1, 0, -1)
    )
    return b"\3" + b"".join(headers) + struct.pack("<II", 0, 8)


@pytest.mark.parametrize(
    "core",
    ["1,", "[1}", "]", "][", "[", '"open', "NaN", '{"a" 1}', "{[]:1}", "[] []", "'a'"],
)
def test_rejects_malformed_deeply_nested_text(core):
    assert document_text(build_nested_json_text(core).encode()) is None
    assert document_text((build_nested_json_text("") + core).encode()) is None


def test_node_counts_are_independent_of_nesting_depth():
    inner_json = '{"a": [1, {"b": "]"}], "c": 0, "c": [[], null], "a\\".\\"b": true}'
    prefix = "$" + "[*]" * NESTING_DEPTH
    nested_counts = [
        ("$" + path[len(prefix) :], *rest)
        for path, *rest in count_nodes_by_path(build_nested_json_text(inner_json))
        if path.startswith(prefix)
    ]
    assert sorted(nested_counts) == sorted(count_nodes_by_path(inner_json))


def test_decoding_and_profiling_handle_text_and_binary_json(spark):
    payloads = build_nested_json_text("").encode(), build_nested_json_binary()
    common_fields = {
        "event_schema_name": "shop",
        "event_table_name": "notes",
        "column_name": "extra",
    }
    values_df = create_table_df(
        spark,
        "json_values",
        [
            {"value_id": n, **common_fields, "payload": payload}
            for n, payload in enumerate(payloads)
        ],
    )
    documents = collect_rows(with_documents(values_df), "status", "document")
    assert documents == [
        ("text", build_nested_json_text("")),
        ("binary", build_nested_json_text("")),
    ]
    deepest_paths_df = profile_json_paths(values_df).filter(
        f"octet_length(json_path) > {3 * NESTING_DEPTH - 4}"
    )
    assert collect_rows(
        deepest_paths_df, "value_type", "node_count", "document_count"
    ) == [("array", 2, 2)]
