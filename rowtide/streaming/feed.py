"""Streaming export of packets received over replica connections."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.exports.options import ExportOptions
from rowtide.exports.outputs import EVENTS, FOLDER_COORDINATE, QUARANTINE, ExportRoot
from rowtide.exports.selection import is_wanted, offers, skips_transactions, with_range
from rowtide.exports.writing import Selection, write_export
from rowtide.frames import aggregate, keep_first, union_all, with_columns
from rowtide.functions.sql import is_type
from rowtide.model import ARCHIVE_EVENT_KEY, EVENT_KEY, SOURCE_KEY, TABLE_KEY, EventType
from rowtide.operators import decoding, feed
from rowtide.operators.ordered import ARRIVAL_ORDER
from rowtide.operators.reports import log_heads
from rowtide.parallel import run_concurrently
from rowtide.sinks.batch_tables import BatchTable
from rowtide.sinks.event_tables import EventLedger, new_events
from rowtide.sinks.scratch import broadcast_if_small, materialize, spilled
from rowtide.sources.feed import parse_packets
from rowtide.sources.tables import SCHEMAS, stream_table
from rowtide.streaming.progress import ProgressStore
from rowtide.streaming.runner import RunLimits, run_batches

_EVENT_ORDER = ARRIVAL_ORDER.then("inner_ix")
_IS_ROTATE = is_type(EventType.ROTATE)
_IS_TABLE_MAP = is_type(EventType.TABLE_MAP)
_HAS_CHANGES = is_type(
    *EventType.ROWS, *EventType.UNDECODED, EventType.COMPRESSED_TRANSACTION
)


class FeedExport:
    """Tracks binlog files and table maps across a stream of ``feed_packets`` and exports the changes in parts.

    Each source's packets must be delivered in arrival order. Events that a server resends after a reconnect are
    deduplicated. Compressed transactions are decompressed, and change events that yield no rows are quarantined.
    Packets are assumed to have checksums unless ``always_checksummed`` is false, in which case the latest format
    description event determines whether they do.

    A source stops at its first packet at or past the stop position set by ``options`` or its row in ``ranges``. Its
    later packets are buffered for a run with a later stop position or none, while the other sources continue. The start
    position and skipped transactions are controlled by the replica connection, not by this job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        options: ExportOptions = ExportOptions(),
        ranges: DataFrame | None = None,
        always_checksummed: bool = True,
    ):
        has_start = (
            offers(ranges, "range_start")
            and not ranges.filter("range_start IS NOT NULL").isEmpty()
        )
        if options.start or has_start or skips_transactions(options, ranges):
            raise ValueError("a feed export takes no start or GTID set")
        self.exports = ExportRoot(spark, f"{folder}/exports")
        self._catalog = catalog
        self._options = options
        self._ranges = ranges
        self._always_checksummed = always_checksummed
        self._checkpoint = f"{folder}/checkpoint"
        self._progress = ProgressStore(spark, f"{folder}/progress", _EVENT_ORDER)
        # State packets: each source's latest Rotate, latest format description, and latest table map per table id.
        self._standing = BatchTable(
            spark,
            f"{folder}/progress/standing",
            "source_id BIGINT, arrival_block BIGINT, arrival BIGINT, type_code INT, table_id BIGINT, body BINARY",
        )
        self._exported = EventLedger(spark, f"{folder}/progress/exported")
        self._held = BatchTable(
            spark, f"{folder}/progress/held", SCHEMAS["feed_packets"]
        )
        # Single row: the last completed micro-batch, and the first part whose buffered packets are still pending.
        self._position = BatchTable(
            spark,
            f"{folder}/progress/position",
            "stream_batch BIGINT, held_from BIGINT",
        )

    def run(self, input_dir: str, limits: RunLimits = RunLimits()) -> ExportRoot:
        """Export buffered packets, then new ones from ``<input_dir>/feed_packets.parquet``. Return this run's parts."""
        spark = self.exports.spark
        first_part = self._progress.next_part()
        batch_id, held_from = self._position_before(first_part)
        pending_dirs = [
            folder
            for part, folder in self._held.finished(first_part).items()
            if part >= held_from
        ]
        if not (buffered := self._held.read_folders(pending_dirs)).isEmpty():
            self._export_part(buffered, first_part, batch_id, held_from=first_part)
        packets = stream_table(spark, input_dir, "feed_packets", limits.bytes_per_batch)
        run_batches(packets, self.export_batch, self._checkpoint, limits)
        return ExportRoot(
            spark, self.exports.path, range(first_part, self._progress.next_part())
        )

    def export_batch(self, packets: DataFrame, batch_id: int) -> None:
        """Export a micro-batch as the next part, unless already exported. A retry overwrites the incomplete part."""
        part = self._progress.next_part()
        last_batch_id, held_from = self._position_before(part)
        if batch_id > last_batch_id:
            self._export_part(packets, part, batch_id, held_from)

    def heads(self) -> DataFrame:
        """Return each source's ``last_arrival`` so far and the ``export_folder`` named after its binlog coordinate."""
        sources = self._progress.before(self._progress.next_part()).sources
        return sources.selectExpr(
            "source_id", "last_read.arrival AS last_arrival", "export_folder"
        )

    def outcomes(self) -> DataFrame:
        """Return the exported events and the quarantined change events, each with its ``status``."""
        events = self.exports.read(EVENTS)
        status = f"if({decoding.IS_ROW_EVENT}, 'undecodable', fault) AS status"
        return union_all(
            events.selectExpr(
                *ARCHIVE_EVENT_KEY,
                "'exported' AS status",
                "id",
                *TABLE_KEY,
                "event_type",
                "event_rows",
            ),
            self.exports.read(QUARANTINE)
            .filter(_HAS_CHANGES)
            .selectExpr(*ARCHIVE_EVENT_KEY, status),
        )

    def _position_before(self, part: int) -> tuple[int, int]:
        return self._position.read_latest(before=part).first() or (-1, 0)

    def _export_part(
        self, packets: DataFrame, part: int, batch_id: int, held_from: int
    ) -> None:
        """Export one part and save its state. Packets are partitioned by type, as most steps read only a few types."""
        spark = self.exports.spark
        run = self.exports.next_run(part)
        prev_progress = self._progress.before(part)
        state_packets = self._standing.read_latest(before=part)
        with spilled(
            self._placed(packets, state_packets, prev_progress.sources), "type_code"
        ) as received:
            in_range, buffered = self._cut_at_stops(
                received, packets, prev_progress.sources
            )
            valid = in_range.filter("fault IS NULL")
            already_exported = self._exported.of_files(
                valid.filter(_HAS_CHANGES), before=part
            )
            with (
                spilled(self._decoded(valid, state_packets)) as decoded,
                spilled(
                    union_all(in_range, decoded).filter("fault IS NOT NULL")
                ) as faults,
            ):
                selection = Selection(
                    row_events=new_events(
                        decoded.filter(decoding.IS_DECODED), already_exported, "arrival"
                    ),
                    table_maps=feed.extract_table_maps(decoded).filter(
                        "column_types IS NOT NULL"
                    ),
                    heads=log_heads(decoding.with_control_fields(valid), _EVENT_ORDER),
                    faults=faults,
                )
                new_progress = write_export(
                    selection, self._catalog, run, _EVENT_ORDER, prev_progress
                )
            position = spark.range(1).selectExpr(
                f"{batch_id}L AS stream_batch", f"{held_from}L AS held_from"
            )
            run_concurrently(
                spark,
                lambda: self._standing.write(
                    _get_latest_state_packets(union_all(state_packets, valid)), part
                ),
                lambda: self._exported.record(run.read(EVENTS), already_exported, part),
                lambda: self._held.write(buffered, part),
                lambda: self._position.write(position.coalesce(1), part),
            )
        self._progress.save(part, prev_progress, new_progress, batch_id)

    def _placed(
        self, packets: DataFrame, state_packets: DataFrame, sources: DataFrame
    ) -> DataFrame:
        """Parse a batch's packets into binlog events, setting ``fault`` on the invalid ones.

        Packets before a source's first Rotate have no binlog file. Of those, only change events are reported as
        ``no_file``.

        An as-of join scans its rows and its markers twice each. To keep the second join from recomputing the first,
        both take their blocks from the parsed packets, and their markers from one materialized copy of the Rotate and
        format description events.
        """
        last_read = broadcast_if_small(sources.select("source_id", "last_read"))
        parsed = with_columns(
            parse_packets(packets, self._always_checksummed).join(
                last_read, "source_id", "left"
            ),
            fault="CASE WHEN NOT is_whole THEN 'cut_packet' WHEN arrival <= last_read.arrival THEN 'out_of_order' END",
            packet=f"if(is_whole AND NOT {_IS_ROTATE}, NULL, packet)",
        )
        blocks, markers = parsed, parsed.filter("fault IS NULL")
        if not self._always_checksummed:
            markers = materialize(
                markers.filter(is_type(EventType.ROTATE, EventType.FORMAT_DESCRIPTION))
            )
            descriptions = union_all(markers, state_packets)
            parsed, markers = (
                feed.strip_checksums(df, descriptions, blocks)
                for df in (parsed, markers)
            )
        with_filenames = feed.assign_binlog_filenames(
            parsed, union_all(markers, state_packets), blocks
        )
        has_coordinate = f"binlog_filename IS NOT NULL OR {_IS_ROTATE}"
        return with_filenames.filter(
            f"fault IS NOT NULL OR {has_coordinate} OR {_HAS_CHANGES}"
        ).selectExpr(
            *EVENT_KEY,
            *ARRIVAL_ORDER.columns,
            "binlog_position - event_length AS start_position",
            "0 AS inner_ix",
            "binlog_timestamp",
            "received_at AS inserted_at",
            "type_code",
            "table_id",
            "if(is_whole, body, packet) AS body",
            f"coalesce(fault, if({has_coordinate}, NULL, 'no_file')) AS fault",
        )

    def _cut_at_stops(
        self, events: DataFrame, packets: DataFrame, sources: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the events up to each source's stop position, and the raw packets after it.

        The stop position may already have been reached in an earlier part.
        """
        if not (self._options.stop or offers(self._ranges, "range_stop")):
            return events, packets.filter("false")
        coordinates = union_all(
            events.filter("fault IS NULL").selectExpr(
                "source_id", "arrival", f"{feed.COORDINATE} AS place"
            ),
            sources.selectExpr(
                "source_id", "last_read.arrival", f"{FOLDER_COORDINATE} AS place"
            ),
        )
        at_or_past_stop = with_range(coordinates, self._options, self._ranges).filter(
            "place >= range_stop"
        )
        cutoffs = broadcast_if_small(
            aggregate(at_or_past_stop, SOURCE_KEY, cut="min(arrival)")
        )
        in_range = (
            events.join(cutoffs, "source_id", "left")
            .filter("(arrival > cut) IS NOT TRUE")
            .drop("cut")
        )
        return in_range, packets.join(cutoffs, "source_id").filter("arrival > cut")

    def _decoded(self, packets: DataFrame, state_packets: DataFrame) -> DataFrame:
        """Return the selected table maps and change events, including those inside compressed transactions.

        Each change event is either decoded or has a ``fault``.
        """
        events = feed.resolve_event_tables(packets, union_all(packets, state_packets))
        events = events.filter(f"{is_wanted(self._options)} OR fault IS NOT NULL")
        events = decoding.with_fault(decoding.decode_rows(events))
        if self._options.wrapped_values:
            events = decoding.wrap_values(decoding.with_layouts(events))
        events = with_columns(events, body=f"if({decoding.IS_DECODED}, NULL, body)")
        return events.select(
            *packets.columns,
            *TABLE_KEY,
            "event_type",
            "column_count",
            "event_row_count",
            "event_rows",
        )


def _get_latest_state_packets(packets: DataFrame) -> DataFrame:
    state_packets = packets.filter(
        is_type(EventType.ROTATE, EventType.FORMAT_DESCRIPTION, EventType.TABLE_MAP)
    )
    return keep_first(
        state_packets,
        ["source_id", "type_code", f"if({_IS_TABLE_MAP}, table_id, NULL)"],
        ["arrival DESC"],
    )
