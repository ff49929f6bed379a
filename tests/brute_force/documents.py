"""Reference implementations of the jobs on stored JSON values. JSON decoding itself is covered by the codec tests."""

import json
from collections import Counter

from rowtide.codec.documents import document_text

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def _walk_json_nodes(node, path="$"):
    yield path, _JSON_TYPE_NAMES.get(type(node), "null")
    for key, member in node.items() if isinstance(node, dict) else ():
        yield from _walk_json_nodes(member, f'{path}."{key}"')
    for element in node if isinstance(node, list) else ():
        yield from _walk_json_nodes(element, f"{path}[*]")


def json_documents(capture):
    for value in capture.table("json_values"):
        if document := document_text(value.payload or b""):
            yield value.value_id, (
                "text" if value.payload[0] > 15 else "binary"
            ), document
        else:
            yield value.value_id, "null" if value.payload is None else "malformed", None


def json_path_profile(capture):
    node_counts = Counter()
    document_counts = Counter()
    for value in capture.table("json_values"):
        if document := document_text(value.payload or b""):
            column = value.event_schema_name, value.event_table_name, value.column_name
            path_keys = [
                (*column, *node) for node in _walk_json_nodes(json.loads(document))
            ]
            node_counts.update(path_keys)
            document_counts.update(set(path_keys))
    return [(*key, count, document_counts[key]) for key, count in node_counts.items()]
