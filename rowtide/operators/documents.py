"""Decode JSON column values to queryable text and profile their structure."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rowtide.codec.batching import iter_chunks
from rowtide.codec.documents import compact_text, document_text, count_nodes_by_path
from rowtide.frames import aggregate, with_columns
from rowtide.functions.sql import comma_join
from rowtide.model import TABLE_KEY


def decode_json_text(payload: Column | str, compact: bool = False) -> Column:
    """Decode a binary column of stored JSON values to text for ``parse_json``. Malformed values become null."""
    to_text = compact_text if compact else document_text

    @arrow_udf("STRING")
    def decode_document(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (to_text(value or b"") for value in payloads.to_pylist()), pa.string()
        )

    return decode_document(payload)


def with_documents(values: DataFrame, column: str = "payload") -> DataFrame:
    """Add each value's decoded ``document`` and its ``status``: null, malformed, text or binary."""
    status = f"""CASE WHEN {column} IS NULL THEN 'null'
                      WHEN document IS NULL THEN 'malformed'
                      WHEN {column} >= X'10' THEN 'text' ELSE 'binary' END"""
    return with_columns(
        values.withColumn("document", decode_json_text(column)), status=status
    )


def profile_json_paths(values: DataFrame, column: str = "payload") -> DataFrame:
    """Count JSON nodes, and the documents containing them, per table, column, JSON path and value type."""
    column_keys = [*TABLE_KEY, "column_name"]
    group_keys = [*column_keys, "json_path", "value_type"]

    def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = enumerate(
                document_text(value or b"") for value in batch[column].to_pylist()
            )
            records = (
                (row_ix, *counts)
                for row_ix, text in documents
                if text
                for counts in count_nodes_by_path(text)
            )
            for chunk in iter_chunks(records, lambda record: len(record[1])):
                indices, *path_columns = map(list, zip(*chunk))
                yield pa.record_batch(
                    [*batch.select(column_keys).take(indices).columns, *path_columns],
                    [*group_keys, "nodes"],
                )

    schema = comma_join([*(f"{key} STRING" for key in group_keys), "nodes BIGINT"])
    node_counts = values.select(*column_keys, column).mapInArrow(count_nodes, schema)
    return aggregate(
        node_counts, group_keys, node_count="sum(nodes)", document_count="count(*)"
    )
