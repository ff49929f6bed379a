"""A small, seeded random capture dataset in which nearly every row is an edge case."""

import random
from datetime import timedelta
from typing import NamedTuple

from tests.brute_force.capture import from_epoch_seconds
from tests.builders import events as encode
from tests.builders.events import BASE_TIMESTAMP
from tests.builders.tables import (
    build_catalog_rows,
    staged_event,
    staged_map,
    staged_rows,
)
from tests.builders.values import document_bytes

SERVER_UUIDS = (
    "3e11fa47-71ca-11e1-9e33-c80aa9429562",
    "a0000000-0000-0000-0000-00000000000b",
)
MAX_GTID_NUMBER = 2**63 - 1

TEXT_VALUES = [
    '""',
    '"1"',
    '"null"',
    '" é"',
    '"FF00"',
    r'"},{\"COLUMN_1\":"',
    r'"a\\"',
    '"{{"',
    r'"x,\n\u001F"',
    '"😀\'"',
]
JSON_DOCUMENTS = [
    "1",
    '"1"',
    "[1.50,{}]",
    '{"COLUMN_1":7}',
    '{"z":"}","COLUMN_2":{"COLUMN_1":1,"COLUMN_3":[]}}',
    '[{"a":1},{"COLUMN_1":2}]',
    '[{"before":{"COLUMN_1":1},"after":{"COLUMN_1":2}},{"before":{"COLUMN_1":"{"}}]',
]


class Column(NamedTuple):
    name: str
    declared: str
    code: int
    meta: int
    cells: list


ID_COLUMN = Column("id", "bigint", 8, 0, ["1", "1", "1", "2", "3", "-4", "10"])
PRICE_COLUMN = Column(
    "total", "decimal(12,2)", 246, 524, ['"0.00"', '"-0.05"', '"9999999999.99"']
)
CREATED_AT_COLUMN = Column(
    "created_at",
    "datetime(6)",
    18,
    6,
    ['"0000-00-00 00:00:00.000000"', '"2024-09-29 02:50:00.000001"'],
)
UPDATED_AT_COLUMN = Column(
    "updated_at",
    "timestamp(3)",
    17,
    3,
    ['"2024-09-29 02:50:00"', '"2038-01-19 03:14:07.120000"'],
)

# Each table's current columns and primary key column names. A key of None excludes the table from the catalog.
TABLES = {
    ("shop", "baskets"): (
        [
            ID_COLUMN,
            Column("account_id", "bigint", 8, 0, ["5", "6"]),
            Column("state", "enum('new','open')", 254, 0xF701, ["0", "1", "2", "200"]),
            PRICE_COLUMN,
            Column("currency", "char(3)", 254, 0xFE30, TEXT_VALUES),
            Column("voucher", "varchar(24)", 15, 96, TEXT_VALUES),
            CREATED_AT_COLUMN,
            UPDATED_AT_COLUMN,
            Column("channel", "varchar(12)", 15, 48, TEXT_VALUES),
        ],
        ["id"],
    ),
    ("lab", "probe_readings"): (
        [
            ID_COLUMN,
            Column("counter", "bigint unsigned", 8, 0, ["-1", "7", str(-(2**63))]),
            Column("tilt", "tinyint", 1, 0, ["-128", "127"]),
            Column("pulses", "int unsigned", 3, 0, ["-1", "0"]),
            Column("heat", "float", 4, 4, ["0.1", "2", "-16777216"]),
            Column(
                "ratio", "double", 5, 8, ["0.00000001", "-3", "0.30000000000000004"]
            ),
            Column(
                "fine_dose",
                "decimal(65,30)",
                246,
                30 * 256 + 65,
                [f'"-{"9" * 35}.{"0" * 29}1"'],
            ),
            Column(
                "read_on",
                "date",
                10,
                0,
                ['"0000-00-00"', '"0987-01-02"', '"9999-12-31"'],
            ),
            Column(
                "elapsed",
                "time(4)",
                19,
                4,
                ['"-838:59:59.000000"', '"-00:00:00.000100"', '"01:02:03.400000"'],
            ),
            Column("old_elapsed", "time", 11, 0, ['"-00:00:01"', '"838:59:59"']),
            Column(
                "old_local_at",
                "datetime",
                12,
                0,
                ['"0000-00-00 00:00:00"', '"2001-02-03 04:05:06"'],
            ),
            Column("built", "year", 13, 0, ["0", "2155"]),
            Column("site", "char(100)", 254, 0xEE90, TEXT_VALUES),
            Column("raw_bytes", "longblob", 252, 4, TEXT_VALUES),
            Column("is_ok", "bit(1)", 16, 1, ["true", "false"]),
            Column("lamps", "bit(64)", 16, 2048, ["0", str(2**64 - 1)]),
            Column("modes", "set('a')", 254, 0xF808, ["0", str(2**63)]),
            CREATED_AT_COLUMN,
            UPDATED_AT_COLUMN,
            Column("detail", "json", 245, 4, JSON_DOCUMENTS),
        ],
        ["id"],
    ),
    (" mé,téo", 'a."b"`\\\nc'): (
        [
            Column("COLUMN_2", "json", 245, 4, JSON_DOCUMENTS),
            Column('say "hi"', "varchar(9)", 15, 36, TEXT_VALUES[:4]),
            Column("before", "json", 245, 4, JSON_DOCUMENTS),
            Column("a,b\\c.", "int", 3, 0, ["1", "2"]),
        ],
        ['say "hi"', "a,b\\c."],
    ),
    ("shop", "scans"): ([PRICE_COLUMN, ID_COLUMN], []),
    ("shop", "QRTZ_LOCKS"): ([ID_COLUMN], ["id"]),
    ("tmp", "wide"): ([ID_COLUMN._replace(name=f"c{n}") for n in range(12)], ["c11"]),
    ("crm", "payments"): (
        [ID_COLUMN, Column("detail", "json", 245, 4, JSON_DOCUMENTS)],
        None,
    ),
}


def build_layout(columns):
    return [(column.code, column.meta, column.name != "id") for column in columns]


class EdgeCaseCaptureGenerator:
    """Generates random capture tables. ``size`` is the approximate number of transactions per source."""

    def __init__(self, seed, size=40):
        self.random, self.size = random.Random(seed), size
        self.tables = {"row_events": [], "table_maps": [], "control_events": []}
        for source_id in (1, 2):
            self._stage(source_id)
        self.tables["control_events"].append(staged_event(50, source_id=3, type_code=4))
        self.tables["control_events"].append(
            staged_event(5, file=2_000_000, source_id=9, type_code=33)
        )
        self.tables.update(
            table_columns=self._catalog(),
            binlog_files=self._archive(),
            feed_packets=[*self._feed(20), *self._feed(21)],
            row_snapshots=self._snapshots(),
            capture_runs=[self._run(run_id) for run_id in range(size)],
            gtid_reports=[self._report(set_id) for set_id in range(size)],
            gtid_updates=[self._edit(update_id) for update_id in range(3 * size)],
            json_values=self._json_values(),
        )

    def _chance(self, probability):
        return self.random.random() < probability

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _cells(self, columns, mask=None):
        return [
            (
                "null"
                if (mask and not mask[n])
                or (column.name != "id" and self._chance(0.15))
                else self._pick(*column.cells)
            )
            for n, column in enumerate(columns)
        ]

    def _change(self):
        """Return a random table, its column layout at event time, and the arguments for a row event on it."""
        table = self._pick(*TABLES, ("shop", "baskets"), ("shop", "baskets"))
        columns = TABLES[table][0]
        columns = self._pick(
            *[columns] * 8, columns[:-1] or columns, [*columns, PRICE_COLUMN]
        )
        code = self._pick(23, 30, 24, 31, 31, 31, 25, 32)
        before_mask, after_mask = (
            [n == 0 or self._chance(rate) for n in range(len(columns))]
            for rate in self.random.choices((1, 0.4), k=2)
        )
        rows = []
        for _ in range(self._pick(1, 1, 2, 3)):
            before = self._cells(columns)
            after = [
                old if self._chance(0.8) else new
                for old, new in zip(before, self._cells(columns))
            ]
            before, after = (
                [
                    cell if included else "null"
                    for cell, included in zip(*image_and_mask)
                ]
                for image_and_mask in ((before, before_mask), (after, after_mask))
            )
            rows.append((before if code in (24, 31) else None, after))
        return (
            table,
            build_layout(columns),
            {
                "code": code,
                "rows": rows,
                "included": after_mask,
                "included_before": before_mask,
            },
        )

    def _gtid(self):
        return f"{self._pick(*SERVER_UUIDS)}:{self._pick(0, MAX_GTID_NUMBER, 2**20, 2**20 - 1, *self.random.sample(range(40), 12))}"

    def _stage(self, source_id):
        metadata = {
            "file": 999_998,
            "source_id": source_id,
            "timestamp": BASE_TIMESTAMP - 70_000,
        }
        position = 2**31 - 200

        def add_event(staging_table, build_row, **fields):
            nonlocal position
            position, metadata["timestamp"] = position + 10, metadata[
                "timestamp"
            ] + self.random.randint(-400, 1200)
            delay = self._pick(-3, 0.000001, 2, 2, 2, 200_000)
            for extra_delay in self._pick(*[(0,)] * 12, (), (0, 0), (90_000, 0)):
                self.tables[staging_table].append(
                    build_row(position, **fields, **metadata, delay=delay + extra_delay)
                )

        for _ in range(self.size):
            add_event(
                "control_events",
                staged_event,
                **self._pick(
                    {"type_code": 34}, *[{"type_code": 33, "gtid": self._gtid()}] * 5
                ),
            )
            for _ in range(self._pick(0, 1, 1, 1, 2, 4)):
                table, layout, change = self._change()
                add_event("table_maps", staged_map, layout=layout, table=table)
                add_event("row_events", staged_rows, **change, table=table)
            schema, table_name = self._pick(*TABLES)
            sql = self._pick(
                f"alter table `{table_name}` ADD x int",
                f"ALTER TABLE `{schema}`.`{table_name}` DROP x",
                f"ANALYZE `{table_name}`",
            )
            statement = {
                "type_code": 2,
                "sql_text": sql,
                "default_schema": self._pick(schema, ""),
            }
            add_event(
                "control_events",
                staged_event,
                **self._pick(statement, *[{"type_code": 16, "xid": position % 7}] * 2),
            )
            if self._chance(0.1):
                add_event(
                    "control_events",
                    staged_event,
                    type_code=4,
                    next_filename=f"db.a-bin.{metadata['file'] + 1}",
                    next_position=4,
                )
                metadata["file"], position = metadata["file"] + self._pick(1, 1, 70), 4

    def _catalog(self):
        return [
            row
            for table, (columns, primary_key) in TABLES.items()
            if primary_key is not None
            for row in build_catalog_rows(
                table, {column.name: column.declared for column in columns}, primary_key
            )
        ]

    def _transaction(self):
        """Return a transaction's events, excluding its GTID event. Rows-query SQL is deliberately invalid UTF-8."""
        events = [encode.query_event(b"BEGIN", self._pick("", "météo"))]
        for _ in range(self._pick(1, 1, 2)):
            (table, layout, change), table_id = self._change(), self._pick(
                1, 2, 2**48 - 1
            )
            table_map_layout = self._pick(
                *[layout] * 14, [*layout, (3, 0, True)], [(14, 0, True), *layout[1:]]
            )
            code, body = encode.rows_event(table_id=table_id, layout=layout, **change)
            events += [
                encode.rows_query_event(b"UPDATE t SET a = '\xff\xe2\x82'"),
                encode.table_map(table_id, table, table_map_layout),
            ]
            events += self._pick(
                *[[(code, body)]] * 12,
                [(code, body)] * 2,
                [(code, body[:-1])],
                [(code, b"\x09" + body[1:])],
                [(39, body)],
            )
        xa_id = self._pick(b"a", b"\xff")
        xa_statement = (
            self._pick(b"XA COMMIT", b"xa rollback")
            + b" X'%s',X'',1" % xa_id.hex().encode()
        )
        end_events = (
            encode.xa_prepare_event(xa_id, one_phase=self._chance(0.2)),
            encode.query_event(xa_statement),
            (77, b""),
        )
        return [
            *events,
            self._pick(
                encode.commit_event(2**64 - 1), encode.commit_event(3), *end_events
            ),
        ]

    def _archive(self):
        files = []
        for source_id, file_number in (
            (10 + n % 2, 999_995 + n) for n in range(self.size // 3)
        ):
            next_filename = f"my_log.{file_number + self._pick(2, 2, 1)}"
            previous_gtids = [
                (
                    server,
                    [(30, MAX_GTID_NUMBER), (1, self._pick(1, 9))][
                        : self._pick(0, 1, 2)
                    ],
                )
                for server in SERVER_UUIDS[::-1]
            ]
            events = [
                encode.previous_gtids(previous_gtids[: self._pick(0, 1, 2, 2)])
            ] * self._chance(0.8)
            for _ in range(self._pick(0, 4, 6)):
                transaction = self._transaction()
                compressed = encode.compressed_payload_event(transaction)
                events += [
                    self._pick((34, bytes(25)), *[encode.gtid(self._gtid())] * 4)
                ]
                events += self._pick(
                    *[transaction] * 5, *[[compressed]] * 3, [(40, compressed[1][:-2])]
                )
            content = encode.build_binlog_file(
                events
                + self._pick([], [(3, b"")], *[[encode.rotate(next_filename)]] * 3),
                checksummed=source_id == 10,
            )
            corrupted = (
                content[:-3],
                content + bytes(40),
                content + b"\1",
                content[:30] + b"x" + content[31:],
            )
            files.append(
                (source_id, file_number, self._pick(*[content] * 4, *corrupted))
            )
        files += [(10, 7, b""), (11, 8, b"\xfebin"), (12, 1, b"not a log")]
        return [
            {
                "source_id": source_id,
                "binlog_filename": f"my_log.{file_number}",
                "archived_at": self._moment(),
                "content": content,
            }
            for source_id, file_number, content in files
        ]

    def _moment(self):
        return from_epoch_seconds(BASE_TIMESTAMP) + timedelta(
            microseconds=self.random.randrange(10**12)
        )

    def _feed(self, source_id):
        packets, position = [], 4
        for step in range(self.size):
            if step % 15 == 2:
                packets.append(
                    encode.serialize_event(
                        encode.rotate(f"feed.{step // 30}"), timestamp=0
                    )
                )
            transaction_packets = []
            for event in [encode.gtid(self._gtid()), *self._transaction()]:
                transaction_packets.append(
                    encode.serialize_event(event, position, BASE_TIMESTAMP + step)
                )
                position += len(transaction_packets[-1])
            packets += transaction_packets + self._pick(
                [],
                [],
                [encode.serialize_event((27, b"feed.0"), 4)],
                packets[-40:-25] if step > 20 else [],
            )
        rows = []
        arrival = 0
        received_at = from_epoch_seconds(BASE_TIMESTAMP)
        for packet in packets:
            arrival += self._pick(*[1] * 30, 200_000)
            received_at += timedelta(
                seconds=self._pick(*[0.5] * 9, -1, 10, 10.000001, 60)
            )
            row = {
                "source_id": source_id,
                "arrival": arrival,
                "received_at": received_at,
            }
            rows += [
                {
                    **row,
                    "packet": self._pick(*[packet] * 40, packet[:-1], packet[:7], b""),
                }
            ] * self._pick(*[1] * 30, 0, 2, 2)
        return rows

    def _snapshots(self):
        columns, rows = TABLES["shop", "baskets"][0], []
        for key in ("1", "2", "3", "-4", "99"):
            event = self._pick(
                *(
                    event
                    for event in self.tables["row_events"]
                    if event["source_id"] == 1
                )
            )
            image = staged_rows(0, 30, [(None, [key, *self._cells(columns[1:])])])[
                "event_rows"
            ][1:-1]
            rows += [
                {
                    **event,
                    "event_schema_name": "shop",
                    "event_table_name": "baskets",
                    "row_key": f"[{key}]",
                    "row_image": image,
                }
            ] * 2
        return rows

    def _run(self, run_id):
        start_event, stop_event = (
            self._pick(*self.tables["row_events"]) for _ in range(2)
        )
        stop_position = stop_event["start_position"] + self._pick(0, 1)
        stop_file = stop_event["binlog_filename"]
        return {
            "run_id": run_id,
            "source_id": self._pick(1, 1, 2, 9),
            "from_file": self._pick(
                None, "", "x.5", *[start_event["binlog_filename"]] * 6, "a:b.1"
            ),
            "from_position": self._pick(
                None,
                -5,
                start_event["start_position"],
                start_event["start_position"] + 1,
            ),
            "stop_at": self._pick(
                None,
                None,
                "",
                stop_file,
                *[f"{stop_file}:{stop_position}"] * 3,
                f"x.{10**30}:{10**30}",
                f"{stop_file}:",
            ),
            "excluded_dbs": self._pick(None, "", "tmp , Shop,", "lab"),
            "excluded_objects": self._pick(None, "shop.*", " *.baskets,crm.payments"),
            "include_event_types": self._pick(
                None, None, None, "", "extupdaterows , WRITEROWS", "Unknown", "Rows"
            ),
            "gtid_set": self._pick(None, None, "", self._set()),
        }

    def _entry(self):
        starts = self.random.sample(range(40), self._pick(1, 2, 5))
        intervals = (
            self._pick(
                f"{n}",
                f"{n}-{n + 4}",
                f"00{n}-{n + 25}",
                f"0-{n}",
                f"{n}-{MAX_GTID_NUMBER}",
            )
            for n in starts
        )
        return ":".join(
            [self._pick(*SERVER_UUIDS, SERVER_UUIDS[0].upper()), *intervals]
        )

    def _set(self):
        gtid_set = ",\n".join(self._entry() for _ in range(self._pick(0, 1, 2, 4, 9)))
        malformed = (
            gtid_set + " ",
            f"{SERVER_UUIDS[0]}:5-4",
            f"{SERVER_UUIDS[0]}:{MAX_GTID_NUMBER + 1}",
            SERVER_UUIDS[0],
        )
        return self._pick(*[gtid_set] * 20, f",{gtid_set},", None, *malformed)

    def _report(self, set_id):
        polled_at = from_epoch_seconds(
            BASE_TIMESTAMP + 86_400 * self._pick(-1, 0, 1)
        ) + timedelta(seconds=0.9)
        replica = {
            "source_id": self._pick(1, 1, 2, 9),
            "replica_id": self._pick(1, 2, 3),
        }
        return {
            "set_id": set_id,
            **replica,
            "polled_at": polled_at,
            "gtid_set": self._set(),
        }

    def _edit(self, update_id):
        update_kind, gtid_text = self._pick(
            *[("add", self._gtid())] * 6,
            ("put", self._entry()),
            (self._pick("add", "put"), self._set()),
        )
        set_id = self._pick(0, 1, 1, 1, 999, self.random.randrange(self.size))
        return {
            "update_id": update_id << 17,
            "set_id": set_id,
            "update_kind": update_kind,
            "gtid_text": gtid_text,
        }

    def _json_values(self):
        payloads = [
            None,
            b"",
            b'{"a": 1, "a": [true]}',
            b"{",
            *map(document_bytes, JSON_DOCUMENTS),
        ]
        column = {
            "event_schema_name": "crm",
            "event_table_name": "payments",
            "column_name": "detail",
        }
        return [
            {"value_id": n, **column, "payload": payload}
            for n, payload in enumerate(payloads)
        ]
