"""Replay stored tables through a streaming job to backfill its output from historical data.

Rows are written unchanged, in batches (instalments), to the job's inbox folder. The caller runs the job after each one.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions.coordinates import parse_file_number, rough_place
from rowtide.functions.sql import struct
from rowtide.model import SOURCE_KEY
from rowtide.parallel import run_concurrently
from rowtide.sinks import folders
from rowtide.sinks.log_files import write_log_files
from rowtide.sinks.scratch import broadcast_if_small


class DeliveryOrder(NamedTuple):
    """Replay order: ascending by the SQL expression ``number``, either globally or within each ``per`` key."""

    number: str
    per: tuple[str, ...] = ()


BY_STAGING_TIME = DeliveryOrder("unix_micros(inserted_at)")
BY_ARCHIVING_TIME = DeliveryOrder("unix_micros(archived_at)")
BY_ARRIVAL = DeliveryOrder("arrival", SOURCE_KEY)
BY_FILE = DeliveryOrder(parse_file_number("binlog_filename"), SOURCE_KEY)
BY_LOG_ORDER = DeliveryOrder(rough_place(BY_FILE.number, "binlog_position"), SOURCE_KEY)


def replay_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    order: DeliveryOrder,
    instalments: int = 3,
) -> Iterator[str]:
    """Replay capture tables in lockstep to an inbox in a new ``folder``, yielding its path after each instalment."""
    ranges = _compute_delivery_ranges(union_all(*tables.values()), order)
    spark = ranges.sparkSession
    inbox = f"{folder}/inbox"

    def stage_table(name: str) -> None:
        bucketed = _assign_instalments(tables[name], ranges, instalments, order)
        bucketed.write.partitionBy("instalment").parquet(f"{folder}/prepared/{name}")

    run_concurrently(spark, *(partial(stage_table, name) for name in tables))
    for instalment in range(instalments):
        for name in tables:
            folders.create_folder(spark, f"{inbox}/{name}.parquet")
            for staged_path in folders.glob_paths(
                spark, f"{folder}/prepared/{name}/instalment={instalment}"
            ):
                folders.publish_folder(
                    spark, staged_path, f"{inbox}/{name}.parquet/{instalment}"
                )
        yield inbox


def replay_log_files(
    files: DataFrame, folder: str, order: DeliveryOrder, instalments: int = 3
) -> Iterator[str]:
    """Replay a table of archived logs as files to an inbox in ``folder``, yielding its path after each instalment."""
    bucketed = _assign_instalments(
        files, _compute_delivery_ranges(files, order), instalments, order
    )
    inbox = f"{folder}/inbox"
    for instalment in range(instalments):
        write_log_files(bucketed.filter(f"instalment = {instalment}"), inbox)
        yield inbox


def _compute_delivery_ranges(df: DataFrame, order: DeliveryOrder) -> DataFrame:
    bounds = struct(
        low=f"double(min({order.number}))", high=f"double(max({order.number}))"
    )
    return broadcast_if_small(aggregate(df, order.per, span=bounds))


def _assign_instalments(
    df: DataFrame, ranges: DataFrame, instalments: int, order: DeliveryOrder
) -> DataFrame:
    """Add a zero-based ``instalment`` column by splitting each range into equal-width buckets."""
    with_bounds = (
        df.join(ranges, list(order.per))
        if order.per
        else df.withColumn("span", ranges.scalar())
    )
    fraction = (
        f"coalesce(try_divide({order.number} - span.low, span.high - span.low), 0)"
    )
    return with_columns(
        with_bounds,
        instalment=f"least(int({instalments} * {fraction}), {instalments - 1})",
    ).drop("span")
