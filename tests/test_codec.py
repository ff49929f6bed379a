"""Tests for the byte-level codec helpers, run without Spark. All corrupt input is synthetic."""

import io
import json
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.codec.columns import get_column_encoding
from rowtide.codec.documents import compact_text, document_text, count_nodes_by_path
from tests.brute_force.capture import changed_rows, compact
from tests.builders import events
from tests.builders.events import VARCHAR
from tests.builders.values import encode_decimal, document_bytes, encode_opaque

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

json_document_strategy = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**64 - 1) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=20,
)


@deterministic_settings
@given(st.data())
def test_decimal_round_trip_for_any_precision_and_scale(data):
    precision = data.draw(st.integers(1, 65))
    scale = data.draw(st.integers(0, min(precision, 30)))
    unscaled = data.draw(st.integers(1 - 10**precision, 10**precision - 1))
    digits = str(abs(unscaled)).zfill(scale + 1)
    text = "-" * (unscaled < 0) + (
        f"{digits[:-scale]}.{digits[-scale:]}" if scale else digits
    )
    encoding = get_column_encoding(246, scale * 256 + precision)
    packed = encode_decimal(text, precision, scale)
    assert (encoding.size, encoding.render(packed)) == (len(packed), f'"{text}"')


@deterministic_settings
@given(json_document_strategy, st.booleans())
def test_binary_json_round_trip_preserves_key_order(document, large_format):
    assert compact(
        json.loads(document_text(document_bytes(compact(document), large_format)))
    ) == compact(document)


@deterministic_settings
@given(json_document_strategy, st.data())
def test_truncated_documents_are_malformed(document, data):
    payload = document_bytes(compact(document))
    assert document_text(payload[: data.draw(st.integers(0, len(payload) - 1))]) is None


@pytest.mark.parametrize(
    ("payload", "text"),
    [
        (b"\x0b" + struct.pack("<d", 1e-7), "0.0000001"),
        (b"\x0b" + struct.pack("<d", 2e21), "2000000000000000000000"),
        (b"\x0c\x05\x1f/\x7f\\u", '"\\u001F/\x7f\\\\u"'),
        (encode_opaque(246, bytes([4, 3]) + encode_decimal("-0.050", 4, 3)), "-0.050"),
        (
            encode_opaque(10, struct.pack("<q", (2024 * 13 + 2) << 46 | 29 << 41)),
            '"2024-02-29"',
        ),
        (
            encode_opaque(11, struct.pack("<q", -((838 << 12 | 1) << 24 | 120_000))),
            '"-838:00:01.12"',
        ),
        (
            encode_opaque(
                12, struct.pack("<q", (987 * 13 + 1) << 46 | 2 << 41 | 3 << 36)
            ),
            '"0987-01-02 03:00:00"',
        ),
        (encode_opaque(252, bytes(58)), '"' + "A" * 78 + '=="'),
        (b'{"a": 1.0}', '{"a": 1.0}'),
        (b"NaN", None),
        (b'"\xff"', None),
        (b"\x04\x03", None),
        (b"\x0d\x00", None),
        (b"\x02\x01\x00\x07\x00\x02\x00\x00", None),
    ],
)
def test_decodes_known_payloads(payload, text):
    assert document_text(payload) == text


def test_nesting_has_no_depth_limit():
    inner = b"\0\0\4\0"
    for _ in range(3000):
        inner = struct.pack("<HHBH", 1, 7 + len(inner), 2, 7) + inner
    assert document_text(b"\2" + inner) == "[" * 3001 + "]" * 3001


def test_text_json_is_compacted_for_row_images():
    assert (
        compact_text(b'{ "a b" : [1.0, "\\u00e9 \\" \\ud800"] }\n')
        == '{"a b":[1.0,"é \\" \\ud800"]}'
    )


def test_duplicate_keys_use_last_value():
    counts = count_nodes_by_path('{"":1,"":[null,null]}')
    assert list(counts) == [
        ("$", "object", 1),
        ('$.""', "array", 1),
        ('$.""[*]', "null", 2),
    ]
