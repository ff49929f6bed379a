"""Distributed reader and writer for large numbers of export directories, with all file I/O done on the executors.

Spark's built-in writer commits each directory on the driver, and its reader holds every file status on the driver.
With one directory per run and output, that overhead far exceeds the time spent on the data. This module uses the same
layout and formats, so it is interoperable with the built-in reader and writer. Spark still serializes and parses the
CSV and JSON.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    from_json,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.codec.batching import iter_chunks
from rowtide.exports.outputs import EXPORT, FOLDER, Output
from rowtide.frames import with_struct_fields
from rowtide.sinks import folders
from rowtide.sinks.formats import CSV, PARQUET
from rowtide.sinks.scratch import materialize
from rowtide.sources.archive import resolve_arrow_path

_FOLDER_SCHEMA = "part BIGINT, run BIGINT, source_id BIGINT, export_folder STRING"
_LISTING_SCHEMA = f"{_FOLDER_SCHEMA}, output STRING, path STRING, length BIGINT"
_DATA_FILE_PATTERN = re.compile(
    r"(?:part=(-?\d+)/)?run=(-?\d+)/source_id=(-?\d+)/export_folder=([^/]+)/output=([^/]+)/[^._/][^/]*(?<!\._COPYING_)"
)
# Characters that Spark escapes in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_TASK_BYTES = 1 << 26
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 14
_READ_BATCH_ROWS = 1024


def write_folders(df: DataFrame, output: Output, root: str) -> None:
    """Write rows under a new root directory, partitioned by ``run``, ``source_id`` and ``export_folder``.

    Each file is written to a temporary path and renamed once complete. The final name is derived from the task's
    partition ID, so retries are idempotent.
    """
    root, partition_cols = folders.qualify_path(df.sparkSession, root), ["run", *EXPORT]
    output_name = output.name
    file_format = output.file_format
    columns = output.columns
    header = f"{','.join(columns)}\n".encode() if file_format == CSV else b""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(root)
        file_name = f"part-{TaskContext.get().partitionId():05d}.{file_format.name}"
        file_count = 0
        for file_count, (key, group) in enumerate(
            groupby(_split_by_folder(batches), itemgetter(0)), 1
        ):
            segments = (
                f"{column}={_escape_partition_value(value)}"
                for column, value in zip(
                    partition_cols, key.split("/", len(partition_cols) - 1)
                )
            )
            folder = f"{base_path}/{'/'.join(segments)}/output={output_name}"
            temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
            folder_batches = map(itemgetter(1), group)
            file_system.create_dir(folder)
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                if file_format == PARQUET:
                    _write_parquet(stream, folder_batches)
                else:
                    _write_lines(stream, header, folder_batches)
            file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"written": [file_count]})

    if file_format != PARQUET:
        serialize = to_csv if file_format == CSV else to_json
        columns = [
            serialize(struct(*columns), file_format.write_options)
            .cast("binary")
            .alias("line")
        ]
    sorted_df = df.sortWithinPartitions(*partition_cols, *output.order).select(
        concat_ws("/", *partition_cols).alias("folder"), *columns
    )
    sorted_df.mapInArrow(write_partition, "written BIGINT").write.format("noop").mode(
        "append"
    ).save()


def list_folders(
    spark: SparkSession, root: str, parts: range | None = None
) -> DataFrame:
    """List the data files under a root with their ``FOLDER`` and ``output`` columns, using each part's latest run."""
    root, parallelism = (
        folders.qualify_path(spark, root),
        spark.sparkContext.defaultParallelism,
    )
    listing_type = pa.struct(to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA)))

    def list_runs(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(root)
        top_level_folders = _list_subfolders(file_system, base_path)
        runs = [name for _, name in _parse_partition_folders(top_level_folders, "run")]
        for part_number, part_folder in _parse_partition_folders(
            top_level_folders, "part"
        ):
            if parts is None or part_number in parts:
                latest_run = sorted(
                    _parse_partition_folders(
                        _list_subfolders(file_system, f"{base_path}/{part_folder}"),
                        "run",
                    )
                )[-1:]
                runs += [f"{part_folder}/{name}" for _, name in latest_run]
        return (pa.record_batch({"run": chunk}) for chunk in iter_chunks(runs, len))

    def iter_data_files(runs: Iterable[str]) -> Iterator[tuple]:
        file_system, base_path = resolve_arrow_path(root)
        for run in runs:
            for entry in file_system.get_file_info(
                FileSelector(f"{base_path}/{run}", recursive=True)
            ):
                if entry.is_file and (
                    match := _DATA_FILE_PATTERN.fullmatch(
                        entry.path.removeprefix(f"{base_path}/")
                    )
                ):
                    *numeric_keys, export_folder, output = match.groups()
                    yield *(n and int(n) for n in numeric_keys), unquote(
                        export_folder
                    ), output, match[0], entry.size

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = chain.from_iterable(batch["run"].to_pylist() for batch in batches)
        for chunk in iter_chunks(iter_data_files(runs), lambda file: len(file[-2])):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, listing_type))

    # An RDD has no size estimate, which stops Spark from broadcasting the files' rows just because the listing is small.
    seed_df = spark.sparkContext.parallelize([(root,)], 1).toDF("root STRING")
    runs_df = seed_df.mapInArrow(list_runs, "run STRING")
    return materialize(
        runs_df.repartition(parallelism, "run").mapInArrow(list_files, _LISTING_SCHEMA)
    )


def read_folders(
    listing_df: DataFrame, output: Output, root: str, lenient: bool = False
) -> DataFrame:
    """Read one output's rows, with their ``FOLDER`` columns. If ``lenient``, corrupt data is skipped or read as null."""
    spark = listing_df.sparkSession
    file_format = output.file_format
    root = folders.qualify_path(spark, root)
    file_schema_ddl = output.schema if file_format == PARQUET else "line BINARY"
    schema = to_arrow_schema(StructType.fromDDL(file_schema_ddl))

    def iter_file_batches(
        files: pa.RecordBatch,
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        file_system, base_path = resolve_arrow_path(root)
        for file_index, path in enumerate(files["path"].to_pylist()):
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                is_parquet = file_format == PARQUET
                try:
                    for batch in (
                        _read_parquet(file, schema)
                        if is_parquet
                        else _read_lines(file, file_format == CSV)
                    ):
                        yield file_index, batch
                except (OSError, ValueError, pa.ArrowNotImplementedError):
                    if not lenient:
                        raise

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for chunk in iter_chunks(
                iter_file_batches(files),
                lambda item: item[1].get_total_buffer_size() + _FILE_OPEN_COST_BYTES,
            ):
                partition_values = files.select(FOLDER).take(
                    [
                        file_index
                        for file_index, batch in chunk
                        for _ in range(len(batch))
                    ]
                )
                data = pa.concat_batches([batch for _, batch in chunk])
                yield pa.RecordBatch.from_arrays(
                    partition_values.columns + data.columns, [*FOLDER, *schema.names]
                )

    files_df = listing_df.where(col("output") == output.name)
    (task_count,) = files_df.selectExpr(
        f"least(count(*), sum(length + {_FILE_OPEN_COST_BYTES}) DIV {_TASK_BYTES})"
    ).first()
    repartitioned_df = materialize(
        files_df.repartition(
            max(spark.sparkContext.defaultParallelism, task_count), "path"
        )
    )
    rows_df = repartitioned_df.mapInArrow(
        read_partition, f"{_FOLDER_SCHEMA}, {file_schema_ddl}"
    )
    if file_format == PARQUET:
        return rows_df
    parse = from_csv if file_format == CSV else from_json
    options = file_format.read_options | ({"mode": "PERMISSIVE"} if lenient else {})
    return with_struct_fields(
        rows_df, parse(col("line").cast("string"), output.schema, options)
    ).drop("line")


def _escape_partition_value(value: str) -> str:
    return _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _list_subfolders(file_system: FileSystem, folder: str) -> list[str]:
    entries = file_system.get_file_info(FileSelector(folder, allow_not_found=True))
    return [entry.base_name for entry in entries if entry.type == FileType.Directory]


def _parse_partition_folders(
    names: list[str], partition_col: str
) -> list[tuple[int, str]]:
    return [
        (int(match[1]), name)
        for name in names
        if (match := re.fullmatch(f"{partition_col}=(-?[0-9]+)", name))
    ]


def _split_by_folder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches into slices of consecutive rows with the same ``folder``."""
    for batch in batches:
        encoded_folders = pc.run_end_encode(batch["folder"])
        data = batch.drop_columns("folder")
        ends = encoded_folders.run_ends.to_pylist()
        for folder, start, end in zip(
            encoded_folders.values.to_pylist(), [0, *ends], ends
        ):
            yield folder, data.slice(start, end - start)


def _write_parquet(stream: BinaryIO, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(
        stream, first_batch.schema, store_schema=False, write_page_checksum=True
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _write_lines(
    stream: BinaryIO, header: bytes, batches: Iterator[pa.RecordBatch]
) -> None:
    stream.write(header)
    for batch in batches:
        stream.write(b"\n".join([*batch["line"].to_pylist(), b""]))


def _read_parquet(file: BinaryIO, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read only the columns in ``schema``, filling those missing from the file with nulls."""
    reader = pq.ParquetFile(
        file,
        buffer_size=1 << 20,
        coerce_int96_timestamp_unit="us",
        page_checksum_verification=True,
    )
    for batch in reader.iter_batches(
        _READ_BATCH_ROWS, columns=schema.names, use_threads=False
    ):
        if batch.schema != schema:
            columns_by_name = dict(zip(batch.column_names, batch.columns))
            columns = [
                columns_by_name.get(field.name, pa.nulls(len(batch))).cast(field.type)
                for field in schema
            ]
            batch = pa.RecordBatch.from_arrays(columns, schema=schema)
        yield batch


def _read_lines(file: BinaryIO, is_csv: bool) -> Iterator[pa.RecordBatch]:
    lines = io.BufferedReader(file, 1 << 16)
    records = (
        record.rstrip(b"\r\n")
        for record in (_iter_csv_records(lines) if is_csv else lines)
        if not record.isspace()
    )
    if is_csv:
        next(records, None)
    for chunk in iter_chunks(records, len):
        yield pa.RecordBatch.from_arrays([pa.array(chunk, pa.binary())], ["line"])


def _iter_csv_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Yield CSV records, joining lines where a quoted field spans more than one."""
    buffered_lines, quote_count = [], 0
    for line in lines:
        buffered_lines.append(line)
        quote_count += line.count(b'"')
        if quote_count % 2 == 0:
            yield b"".join(buffered_lines)
            buffered_lines = []
    if buffered_lines:
        yield b"".join(buffered_lines)
