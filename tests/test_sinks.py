from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException

from rowtide.frames import aggregate
from rowtide.sinks.batch_tables import BatchTable, UpsertTable
from rowtide.sinks.formats import CSV, JSON
from rowtide.sinks.log_files import write_log_files
from rowtide.sinks.scratch import get_scratch_root, spilled
from tests.builders.tables import create_table_df
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "file_format", [CSV, JSON], ids=lambda file_format: file_format.name
)
def test_text_formats_round_trip_all_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"\\',
        "two\nlines\r\n",
        "\\N",
        "null",
        "#",
        "é😀",
    ]
    rows = [
        (text, datetime(2024, 9, 28, 14, 0, 0, n + 1, UTC))
        for n, text in enumerate(texts)
    ]
    assert_rows(
        file_format.write_and_read(
            spark.createDataFrame(rows, "text STRING, at TIMESTAMP"), f"{tmp_path}/out"
        ),
        rows,
    )


def test_batch_table_ignores_incomplete_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    table.write(spark.range(2), 0)
    (tmp_path / "batch=1" / "attempt=0").mkdir(parents=True)
    (tmp_path / "batch=1" / "attempt=0" / "part-0.parquet").write_bytes(b"half")
    assert table.next_number() == 1
    assert_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(5, 6), 1)
    assert_rows(table.read(), [(0,), (1,), (5,)])


def test_upserts_are_idempotent_across_compactions_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id BIGINT, n BIGINT",
        lambda df: aggregate(df, ["id"], n="sum(n)"),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert_rows(table.read(), [(key, 5 - key) for key in range(5)])
    assert {Path(path).parents[1].name for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_spill_directory_is_removed_on_exit(spark):
    with spilled(spark.range(3)) as df:
        spill_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert spill_dir.parent.exists() and not spill_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_write_log_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_table_df(
        spark,
        "binlog_files",
        [{"source_id": 1, "binlog_filename": "../../bin.1", "content": b""}],
    )
    with pytest.raises(PythonException, match="not a plain file name"):
        write_log_files(files_df, str(tmp_path / "logs"))
