"""Binary log constants: event type codes, column type codes and key columns."""

# MySQL and MariaDB binary log event type codes, mapped to the names used in allowlists.
EVENT_TYPE_NAMES = {
    0: "Unknown",
    1: "StartV3",
    2: "Query",
    3: "Stop",
    4: "Rotate",
    5: "Intvar",
    6: "Load",
    7: "Slave",
    8: "CreateFile",
    9: "AppendBlock",
    10: "ExecLoad",
    11: "DeleteFile",
    12: "NewLoad",
    13: "Rand",
    14: "UserVar",
    15: "FormatDescription",
    16: "Xid",
    17: "BeginLoadQuery",
    18: "ExecuteLoadQuery",
    19: "TableMap",
    20: "PreGaWriteRows",
    21: "PreGaUpdateRows",
    22: "PreGaDeleteRows",
    23: "WriteRows",
    24: "UpdateRows",
    25: "DeleteRows",
    26: "Incident",
    27: "HeartBeat",
    28: "Ignorable",
    29: "RowsQuery",
    30: "ExtWriteRows",
    31: "ExtUpdateRows",
    32: "ExtDeleteRows",
    33: "Gtid",
    34: "AnonymousGtid",
    35: "PreviousGtids",
    36: "TransactionContext",
    37: "ViewChange",
    38: "XaPrepare",
    39: "PartialUpdateRowsEvent",
    40: "TransactionPayload",
    160: "AnnotateRows",
    161: "BinlogCheckpoint",
    162: "MariadbGtid",
    163: "MariadbGtidList",
}

HEADER_BYTES = 19
CHECKSUM_BYTES = 4


class EventType:
    """The event type codes that jobs handle."""

    QUERY = 2
    STOP = 3
    ROTATE = 4
    FORMAT_DESCRIPTION = 15
    COMMIT = 16
    TABLE_MAP = 19
    HEARTBEAT = 27
    ROWS_QUERY = 29
    GTID = 33
    ANONYMOUS_GTID = 34
    PREVIOUS_GTIDS = 35
    XA_PREPARE = 38
    PARTIAL_UPDATE = 39
    COMPRESSED_TRANSACTION = 40
    ANNOTATE_ROWS = 160

    INSERTS = (23, 30)
    UPDATES = (24, 31)
    DELETES = (25, 32)
    ROWS = (*INSERTS, *UPDATES, *DELETES)
    EXTENDED_ROWS = (30, 31, 32)
    OPENERS = (GTID, ANONYMOUS_GTID)
    CLOSERS = (COMMIT, QUERY)
    # Events that represent data changes but are not decoded into rows, mapped to the fault reported for each.
    UNDECODED = {
        20: "old_row_event",
        21: "old_row_event",
        22: "old_row_event",
        26: "incident",
        39: "partial_update",
    }


class ColumnType:
    """Column type codes as recorded in table map events."""

    OLD_DECIMAL = 0
    TINYINT = 1
    SMALLINT = 2
    INT = 3
    FLOAT = 4
    DOUBLE = 5
    OLD_TIMESTAMP = 7
    BIGINT = 8
    MEDIUMINT = 9
    DATE = 10
    OLD_TIME = 11
    OLD_DATETIME = 12
    YEAR = 13
    VARCHAR = 15
    BIT = 16
    TIMESTAMP = 17
    DATETIME = 18
    TIME = 19
    JSON = 245
    DECIMAL = 246
    ENUM = 247
    SET = 248
    BLOBS = (249, 250, 251, 252)
    VAR_STRING = 253
    CHAR = 254
    GEOMETRY = 255

    INTEGER_BYTES = {TINYINT: 1, SMALLINT: 2, MEDIUMINT: 3, INT: 4, BIGINT: 8}


SOURCE_KEY = ("source_id",)
FILE_KEY = ("source_id", "file_seq", "binlog_filename")
EVENT_KEY = ("source_id", "binlog_filename", "binlog_position")
ARCHIVE_EVENT_KEY = (*EVENT_KEY, "inner_ix")
TABLE_KEY = ("event_schema_name", "event_table_name")
SOURCE_TABLE_KEY = (*SOURCE_KEY, *TABLE_KEY)
ROW_KEY = (*SOURCE_TABLE_KEY, "row_key")
LAYOUT_COLUMNS = ("column_types", "column_metas", "null_bits")
