"""Read archived binlog files and parse them into a DataFrame of events.

A ``files`` DataFrame has one row per file: ``source_id``, ``binlog_filename``, ``archived_at`` and either its
``content`` or its ``path`` and ``length``. Files are not splittable, because each event's offset depends on the length
of the previous one, so the file is the unit of parallelism. Servers rotate them at 1 GiB at most.
"""

import io
import re
from collections.abc import Collection, Iterator
from fnmatch import fnmatchcase
from itertools import chain, groupby, repeat
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowtide.codec.batching import iter_chunks
from rowtide.codec.framing import LENGTH_FIELD, RECORD_SCHEMA, split_file
from rowtide.frames import with_columns
from rowtide.functions import event_bodies
from rowtide.functions.coordinates import parse_file_number
from rowtide.functions.sql import is_type
from rowtide.model import EventType
from rowtide.session import limit_python_batch_size, set_if_unset
from rowtide.sinks import folders
from rowtide.sinks.scratch import materialize
from rowtide.sources.contents import OpenFile, map_file_contents
from rowtide.sources.tables import read_for_decoding, build_stream_reader

FILE_SCHEMA = "source_id BIGINT, binlog_filename STRING, archived_at TIMESTAMP, path STRING, length BIGINT"
IS_EVENT = "type_code IS NOT NULL"

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LOG_FILE_GLOB = "*.*[0-9]"
# Matches the hidden files and folders that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_[^/=]*(?:/|$))")
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": _LOG_FILE_GLOB}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTES_PER_TASK = 1 << 27


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files from the ``binlog_files`` table."""
    return read_for_decoding(spark, data_dir, "binlog_files")


def list_log_files(
    spark: SparkSession, folder: str, register: DataFrame | None = None
) -> DataFrame:
    """List the files at ``<folder>/<source_id>/<name>.<number>``, using their modification time as ``archived_at``.

    If ``register`` (the archive's file manifest) is given, its timestamps take precedence and files missing from
    the folder are included too. Missing and empty files are later reported as corrupt.
    """
    listing = _extract_file_metadata(
        spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(folder)
    )
    if register is None:
        return listing.unionByName(materialize(find_empty_log_files(spark, folder)))
    join_keys = ["source_id", "binlog_filename"]
    joined = listing.join(
        register.selectExpr(*join_keys, "archived_at AS registered_at"),
        join_keys,
        "full",
    )
    return joined.selectExpr(
        *join_keys,
        "coalesce(registered_at, archived_at) AS archived_at",
        "path",
        "length",
    )


def find_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List log files on the executors, including empty files. The driver lists only the per-source folders."""
    status_schema = StructType.fromDDL(
        "path STRING, modificationTime TIMESTAMP, length BIGINT"
    )
    arrow_type = to_arrow_type(status_schema)
    root = folders.qualify_path(spark, folder)

    def list_folder(dir_path: str) -> Iterator[tuple]:
        file_system, fs_path = resolve_arrow_path(dir_path)
        for entry in file_system.get_file_info(
            FileSelector(fs_path, recursive=dir_path != root)
        ):
            path = dir_path + entry.path.removeprefix(fs_path)
            is_log = (
                entry.is_file
                and fnmatchcase(entry.base_name, _LOG_FILE_GLOB)
                and not _HIDDEN_PATH_PATTERN.search(path, len(root))
            )
            if is_log and (entry.size or dir_path != root):
                yield path, entry.mtime_ns // 1_000_000 * 1000, entry.size

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dir_paths = chain.from_iterable(
            batch["folder"].to_pylist() for batch in batches
        )
        for chunk in iter_chunks(
            chain.from_iterable(map(list_folder, dir_paths)), lambda file: len(file[0])
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    subfolders = [
        dir_path
        for dir_path in folders.list_subfolders(spark, root)
        if not _HIDDEN_PATH_PATTERN.search(dir_path, len(root))
    ]
    return _extract_file_metadata(
        spark.createDataFrame(pa.table({"folder": [root, *subfolders]})).mapInArrow(
            list_partition, status_schema
        )
    )


def find_empty_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-length log files, which Spark's readers skip."""
    return find_log_files(spark, folder).where("length = 0")


def stream_log_files(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the log files in a folder. Each file is read once, so it must be complete when it appears.

    Spark lists each batch's files twice, by default with one task per file, and the per-task overhead sent to the
    driver far exceeds the listing itself. Listing parallelism is therefore set to the core count unless already set.
    The driver still holds every file's status; use ``streaming.arrivals`` for folders with too many files for that.
    """
    set_if_unset(spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    reader = (
        build_stream_reader(spark, bytes_per_batch)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
    )
    return _extract_file_metadata(reader.options(**_LISTING_OPTIONS).load(folder))


def _extract_file_metadata(listing: DataFrame) -> DataFrame:
    """Select file metadata only. Reading ``content`` would load a whole file into memory and fail above 2 GiB."""
    return listing.selectExpr(
        """coalesce(try_cast(element_at(split(path, '/'), -2) AS BIGINT),
                    raise_error(concat('not in a folder named for a source id: ', path))) AS source_id""",
        "substring_index(path, '/', -1) AS binlog_filename",
        "modificationTime AS archived_at",
        "path",
        "length",
    )


def _repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a file listing by total file size. By default Spark would start a task for every few small files."""
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    listing = listing.coalesce(num_cores)
    (num_tasks,) = listing.selectExpr(
        f"least(count(*), sum(length) DIV {_BYTES_PER_TASK})"
    ).first()
    return listing.drop("length").repartition(max(num_cores, num_tasks))


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def scan_files(
    files: DataFrame, event_types: Collection[int] | None = None
) -> DataFrame:
    """Parse files into a ``log`` DataFrame with one row per readable event, including those in compressed transactions.

    Row events include the body of their table map, so decoding them needs no shuffle. Corrupt data never fails the
    scan. It is recorded in ``fault``, either on the affected compressed transaction or on the end-of-file row emitted
    for every file, which has a null ``type_code``. Extra columns in ``files`` are passed through to each event.

    ``event_types`` filters out unneeded events before they reach the JVM. Each file's last event (``is_last``) and
    rows with a fault are always returned.
    """
    limit_python_batch_size(files.sparkSession)
    if "path" in files.columns and not files.isStreaming:
        files = _repartition_by_size(files)
    passthrough_fields = [
        field for field in files.schema if field.name not in ("path", "content")
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    record_schema = StructType.fromDDL(RECORD_SCHEMA)
    record_type = to_arrow_type(record_schema)
    included_types = frozenset(range(256) if event_types is None else event_types)

    def scan_partition(open_files: Iterator[OpenFile]) -> Iterator[pa.RecordBatch]:
        for batch, batch_files in groupby(open_files, lambda file: file.batch):
            for chunk in iter_chunks(
                _iter_records(batch_files, included_types),
                lambda item: item[1][LENGTH_FIELD] or 0,
            ):
                row_indices, records = map(list, zip(*chunk))
                columns = (
                    batch.select(passthrough_names).take(row_indices).columns
                    + pa.array(records, record_type).flatten()
                )
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough_names + record_type.names
                )

    schema = StructType(passthrough_fields + record_schema.fields)
    if "content" in files.columns:
        events = map_file_contents(files, scan_partition, schema)
    else:
        events = files.mapInArrow(
            lambda batches: scan_partition(_open_listed_files(batches)), schema
        )
    return with_columns(
        events.withColumnRenamed("archived_at", "inserted_at"),
        file_seq=parse_file_number("binlog_filename"),
        type_name=f"if({IS_EVENT}, {event_bodies.TYPE_NAME}, NULL)",
        table_id=f"if({is_type(EventType.TABLE_MAP, *EventType.ROWS)}, {event_bodies.TABLE_ID}, NULL)",
        **event_bodies.parse_mapped_table("table_map"),
    )


def read_log(files: DataFrame, event_types: Collection[int] | None = None) -> DataFrame:
    """Return only the readable events, optionally filtered to ``event_types``."""
    return scan_files(files, event_types).where(
        IS_EVENT if event_types is None else is_type(*event_types)
    )


def _iter_records(
    files: Iterator[OpenFile], included_types: frozenset[int]
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(row_index, record)`` pairs, where ``row_index`` is the file's row in its Arrow batch."""
    for _, row_index, stream in files:
        with stream:
            yield from zip(repeat(row_index), split_file(stream, included_types))


def _open_listed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[OpenFile]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            yield OpenFile(batch, row_index, _open_file(path))


def _open_file(path: str | None) -> BinaryIO:
    if path is None:
        return io.BytesIO()
    file_system, fs_path = resolve_arrow_path(path)
    return io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 1 << 20
    )
