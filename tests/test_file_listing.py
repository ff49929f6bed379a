"""Tests for file discovery in streaming jobs and its overhead."""

import os

import pytest

from rowtide.sources.archive import find_log_files, list_log_files, stream_log_files
from rowtide.streaming.archive import FileJob
from rowtide.streaming.runner import CATCH_UP, RunLimits, run_batches
from tests.builders.events import (
    BASE_TIMESTAMP,
    build_insert_transaction,
    build_binlog_file,
)
from tests.comparing import assert_rows, collect_rows


def test_listing_large_batch_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    num_files = 40 + 10 * sc.defaultParallelism
    source_dir = tmp_path / "inbox" / "7"
    source_dir.mkdir(parents=True)
    for file_number in range(num_files):
        (source_dir / f"bin.{file_number}").write_bytes(
            build_binlog_file(build_insert_transaction(file_number))
        )
    batches = []

    def record_batch(files_df, _):
        batches.append((files_df.count(), sc.getLocalProperty("spark.jobGroup.id")))

    run_batches(
        stream_log_files(session, str(source_dir.parent)),
        record_batch,
        str(tmp_path / "checkpoint"),
        CATCH_UP,
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    ((batch_size, job_group),), tracker = batches, sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        batch_size == num_files
        and max(tracker.getStageInfo(stage).numTasks for stage in stages)
        < num_files / 4
    )


def test_job_receives_all_batch_files_in_few_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    num_files = 40 + 10 * spark.sparkContext.defaultParallelism
    source_dir = tmp_path / "inbox" / "7"
    source_dir.mkdir(parents=True)
    for file_number in range(num_files):
        (source_dir / f"bin.{file_number}").write_bytes(
            build_binlog_file(build_insert_transaction(file_number))
        )
    batches = []

    class CountingJob(FileJob):
        def take_batch(self, files_df, batch_id):
            batches.append((files_df.count(), files_df.rdd.getNumPartitions()))

    CountingJob(session, str(tmp_path / "job")).run(str(source_dir.parent))
    ((batch_size, num_partitions),) = batches
    assert batch_size == num_files and num_partitions < num_files / 4


def write_dummy_files(folder, sizes_by_name):
    """Write zero-filled files with the given names and sizes, with increasing modification times."""
    for index, (name, size) in enumerate(sizes_by_name.items()):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(bytes(size))
        os.utime(folder / name, (0, BASE_TIMESTAMP + 25.0625 * index))
    return str(folder)


class BatchRecorder(FileJob):
    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.batches = {}

    def take_batch(self, files_df, batch_id):
        self.batches[batch_id] = sorted(
            name for (name,) in collect_rows(files_df, "binlog_filename")
        )


def test_driver_checkpoint_stores_no_per_file_state(spark, tmp_path):
    job = BatchRecorder(spark, tmp_path / "job")
    job.run(
        write_dummy_files(
            tmp_path / "inbox",
            {f"7/bin.{file_number}": 1 for file_number in range(500)},
        )
    )
    assert list(map(len, job.batches.values())) == [500]
    assert (
        sum(
            path.stat().st_size
            for path in (tmp_path / "job" / "checkpoint").rglob("*")
            if path.is_file()
        )
        < 10_000
    )


def test_distributed_file_discovery_matches_spark_listing(spark, tmp_path):
    ignored_files = [
        "7/.bin.3",
        "7/_bin.4",
        "7/_copying/7/bin.5",
        ".old/7/bin.6",
        "7/bin.index",
        "7/bin.7._COPYING_",
    ]
    input_dir = write_dummy_files(
        tmp_path / "_in box" / "9",
        dict.fromkeys(["7/bin.1", "east/8/a b.2", "bin.3", *ignored_files], 1),
    )
    files_df = find_log_files(spark, input_dir)
    assert_rows(
        files_df.select("source_id", "binlog_filename"),
        [(7, "bin.1"), (8, "a b.2"), (9, "bin.3")],
    )
    assert_rows(files_df, collect_rows(list_log_files(spark, input_dir)))


def test_batch_contains_oldest_files_up_to_byte_limit_or_one_oversized_file(
    spark, tmp_path
):
    job = BatchRecorder(spark, tmp_path / "job")
    input_dir = write_dummy_files(
        tmp_path / "inbox",
        {"7/bin.9": 4, "8/bin.8": 6, "7/bin.7": 11, "7/bin.6": 0, "7/bin.5": 10},
    )
    job.run(input_dir, RunLimits(max_seconds=0, bytes_per_batch=10))
    assert job.batches == {0: ["bin.8", "bin.9"], 1: ["bin.7"], 2: ["bin.5", "bin.6"]}


def test_follow_mode_discovers_new_files_and_restart_retries_failed_batch(
    spark, tmp_path
):
    class FailingJob(FileJob):
        def take_batch(self, files_df, batch_id):
            write_dummy_files(tmp_path / "inbox", {f"7/bin.{batch_id + 1}": 1})
            if batch_id:
                raise OSError("lost")

    input_dir = write_dummy_files(tmp_path / "inbox", {"7/bin.0": 1})
    with pytest.raises(OSError, match="lost"):
        FailingJob(spark, str(tmp_path / "job")).run(
            input_dir, RunLimits(max_seconds=300, follow=True)
        )
    job = BatchRecorder(spark, tmp_path / "job")
    job.run(input_dir)
    assert job.batches == {1: ["bin.1"], 2: ["bin.2"]}


def test_rejects_checkpoint_without_file_manifests(spark, tmp_path):
    input_dir = write_dummy_files(tmp_path / "inbox", {"7/bin.1": 1})
    run_batches(
        stream_log_files(spark, input_dir),
        lambda *_: None,
        str(tmp_path / "job" / "checkpoint"),
        CATCH_UP,
    )
    with pytest.raises(ValueError, match="would read files twice"):
        BatchRecorder(spark, tmp_path / "job").run(input_dir)
