"""Decode JSON column values, which MySQL stores in a binary format and MariaDB as text."""

import base64
import json
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, repeat

from rowtide.codec.scalars import (
    format_packed_datetime,
    format_packed_time,
    decode_decimal,
    get_decimal_groups,
    quoted,
    format_float,
)
from rowtide.model import ColumnType

# Binary JSON type tags: 0 and 1 are small and large objects, 2 and 3 are small and large arrays.
_MAX_OBJECT_TAG = 1
_MAX_CONTAINER_TAG = 3
_LITERAL_TAG = 4
_DOUBLE_TAG = 11
_STRING_TAG = 12
_OPAQUE_TAG = 15
_INTEGER_FORMATS = {5: "<h", 6: "<H", 7: "<i", 8: "<I", 9: "<q", 10: "<Q"}
_LITERALS = ("null", "true", "false")

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NODE_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def is_text_json(payload: bytes) -> bool:
    return bool(payload) and payload[0] > _OPAQUE_TAG


def document_text(payload: bytes) -> str | None:
    """Decode a stored value to JSON text, or return None if it is malformed. Valid text is returned unchanged."""
    try:
        if is_text_json(payload):
            _parse_json(text := payload.decode())
            return text
        return _decode_binary_json(payload)
    except (LookupError, ValueError, struct.error):
        return None


def compact_text(payload: bytes) -> str | None:
    """Decode like ``document_text``, but also strip whitespace and unnecessary escapes from text payloads."""
    text = document_text(payload)
    if text is None or not is_text_json(payload):
        return text
    text = re.sub(
        rf"({_QUOTED_STRING_PATTERN})|\s+",
        lambda match: quoted(json.loads(match[1])) if match[1] else "",
        text,
    )
    return _escape_lone_surrogates(text)


def count_nodes_by_path(text: str) -> Iterator[tuple[str, str, int]]:
    """Yield ``(path, type, node count)`` for each distinct path and type in a document.

    Paths are processed shortest first and then discarded, because their total size is quadratic in the nesting depth.
    """
    nodes_by_path = {"$": [_parse_json(text)]}
    path_heap = [(1, "$")]
    while path_heap:
        _, path = heappop(path_heap)
        nodes = nodes_by_path.pop(path)
        yield from (
            (path, *type_count)
            for type_count in Counter(_NODE_TYPES[type(node)] for node in nodes).items()
        )
        for segment, child in chain.from_iterable(map(_iter_children, nodes)):
            if (child_path := path + segment) not in nodes_by_path:
                heappush(path_heap, (len(child_path), child_path))
            nodes_by_path.setdefault(child_path, []).append(child)


def _iter_children(node: object) -> Iterable[tuple[str, object]]:
    if isinstance(node, dict):
        return (
            (f'."{_escape_lone_surrogates(key)}"', member)
            for key, member in node.items()
        )
    return zip(repeat("[*]"), node) if isinstance(node, list) else ()


def _parse_json(text: str) -> object:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_json_iteratively(text, decoder)


def _parse_json_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Decode each container at its closing bracket, using ``[n]`` as a placeholder for its n-th nested container."""
    stack, offset = [([], [])], 0
    for token in re.finditer(rf"{_QUOTED_STRING_PATTERN}|[][{{}}]", text):
        if token[0] in "[{":
            stack[-1][0].append(f"{text[offset : token.start()]}[{len(stack[-1][1])}]")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}":
            fragments, children = stack.pop()
            container = decoder.decode("".join(fragments) + text[offset : token.end()])
            for key, value in (
                container.items()
                if isinstance(container, dict)
                else enumerate(container)
            ):
                container[key] = (
                    children[int(value[0])] if isinstance(value, list) else value
                )
            stack[-1][1].append(container)
            offset = token.end()
    ((fragments, (document,)),) = stack
    decoder.decode("".join(fragments) + text[offset:])
    return document


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _escape_lone_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode(errors="backslashreplace").decode()


def _decode_binary_json(data: bytes) -> str:
    """Decode binary JSON to text, using an explicit stack so that nesting depth is unlimited."""
    fragments = []
    stack = [(data[0], 1)]
    remaining_containers = len(data)
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            fragments.append(item)
        elif item[0] > _MAX_CONTAINER_TAG:
            fragments.append(_decode_scalar(data, *item))
        elif remaining_containers := remaining_containers - 1:
            stack.extend(reversed(_decode_container(data, *item)))
        else:
            raise ValueError("containers point at each other")
    return "".join(fragments)


def _decode_container(data: bytes, tag: int, start: int) -> list[str | tuple[int, int]]:
    """Decode one level of an object or array, returning delimiters and keys as text and values as (tag, offset)."""
    is_object = tag <= _MAX_OBJECT_TAG
    word_format, word_bytes, last_inline_tag = ("I", 4, 8) if tag % 2 else ("H", 2, 6)
    count, size = struct.unpack_from(f"<2{word_format}", data, start)
    keys_start = start + 2 * word_bytes
    values_start = keys_start + (count * (word_bytes + 2) if is_object else 0)
    if max(start + size, values_start + count * (word_bytes + 1)) > len(data):
        raise ValueError("container is cut short")
    items = ["{" if is_object else "["]
    for index in range(count):
        prefix = "," if index else ""
        if is_object:
            key_offset, key_length = struct.unpack_from(
                f"<{word_format}H", data, keys_start + index * (word_bytes + 2)
            )
            prefix += (
                quoted(
                    _read_exact(data, start + key_offset, key_length).decode(
                        errors="replace"
                    )
                )
                + ":"
            )
        entry_start = values_start + index * (word_bytes + 1)
        value_tag, offset = struct.unpack_from(f"<B{word_format}", data, entry_start)
        items += prefix, (
            value_tag,
            (
                entry_start + 1
                if _LITERAL_TAG <= value_tag <= last_inline_tag
                else start + offset
            ),
        )
    items.append("}" if is_object else "]")
    return items


def _decode_scalar(data: bytes, tag: int, offset: int) -> str:
    if tag == _STRING_TAG:
        return quoted(_read_length_prefixed(data, offset).decode(errors="replace"))
    if tag == _LITERAL_TAG:
        return _LITERALS[data[offset]]
    if tag == _DOUBLE_TAG:
        return format_float(*struct.unpack_from("<d", data, offset))
    if tag == _OPAQUE_TAG:
        return _decode_opaque(data[offset], _read_length_prefixed(data, offset + 1))
    return str(*struct.unpack_from(_INTEGER_FORMATS[tag], data, offset))


def _decode_opaque(column_type: int, value: bytes) -> str:
    """Decode an opaque SQL value embedded in a JSON document."""
    if column_type in (ColumnType.DECIMAL, ColumnType.OLD_DECIMAL):
        groups = get_decimal_groups(value[0], value[1])
        return decode_decimal(
            _read_exact(value, 2, sum(size for size, _ in groups)), groups, value[1]
        )
    time_types = (ColumnType.TIME, ColumnType.OLD_TIME)
    datetime_types = (
        ColumnType.DATETIME,
        ColumnType.OLD_DATETIME,
        ColumnType.TIMESTAMP,
        ColumnType.OLD_TIMESTAMP,
    )
    if column_type not in (ColumnType.DATE, *time_types, *datetime_types):
        return f'"{base64.b64encode(value).decode()}"'
    (signed,) = struct.unpack_from("<q", value)
    packed, micros = divmod(abs(signed), 1 << 24)
    fraction = f".{micros:06d}".rstrip("0") if micros else ""
    if column_type in time_types:
        return f'"{"-" if signed < 0 else ""}{format_packed_time(packed)}{fraction}"'
    datetime_text = format_packed_datetime(packed)
    return (
        f'"{datetime_text}{fraction}"'
        if column_type in datetime_types
        else f'"{datetime_text.split()[0]}"'
    )


def _read_length_prefixed(data: bytes, offset: int) -> bytes:
    """Read a byte string with a varint length prefix (seven bits per byte)."""
    length = 0
    for index in range(5):
        length |= (data[offset + index] & 0x7F) << 7 * index
        if data[offset + index] < 0x80:
            return _read_exact(data, offset + index + 1, length)
    raise ValueError("length is too long")


def _read_exact(data: bytes, offset: int, length: int) -> bytes:
    if offset + length > len(data):
        raise ValueError("value is cut short")
    return data[offset : offset + length]
