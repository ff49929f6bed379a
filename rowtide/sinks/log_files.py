"""Restore a table of archived binlog files to a directory, for use by MySQL tools and the file readers."""

import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from rowtide.sinks import folders
from rowtide.sources.archive import resolve_arrow_path
from rowtide.sources.contents import OpenFile, map_file_contents


def write_log_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to ``<output_dir>/<source_id>/<binlog_filename>`` from the executors.

    Each file is written under a temporary name and then renamed, so streams and retried tasks never see a partial file.
    Existing files are never overwritten.
    """
    root_uri = folders.qualify_path(files_df.sparkSession, output_dir)
    folders.create_folder(files_df.sparkSession, root_uri)

    def write_partition(open_files: Iterator[OpenFile]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(root_uri)
        file_count = 0
        for batch, row_index, content in open_files:
            source_id, filename, size = (
                batch[column][row_index]
                for column in ("source_id", "binlog_filename", "content_bytes")
            )
            _write_file(
                file_system,
                f"{base_path}/{source_id}",
                filename.as_py(),
                content,
                size.as_py(),
            )
            file_count += 1
        yield pa.record_batch({"written": [file_count]})

    contents_df = files_df.select("source_id", "binlog_filename", "content")
    map_file_contents(contents_df, write_partition, "written BIGINT").write.format(
        "noop"
    ).mode("append").save()


def _write_file(
    file_system: FileSystem,
    output_dir: str,
    filename: str,
    content: BinaryIO,
    size: int | None,
) -> None:
    if "/" in filename:
        raise ValueError(f"not a plain file name: {filename}")
    if size is None:
        raise ValueError(f"no content to write to {output_dir}/{filename}")
    target_info = file_system.get_file_info(f"{output_dir}/{filename}")
    if target_info.is_file:
        if target_info.size != size:
            raise FileExistsError(f"another file is already at {target_info.path}")
        return
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(temp_path, compression=None) as output_stream:
        shutil.copyfileobj(content, output_stream)
    file_system.move(temp_path, target_info.path)
