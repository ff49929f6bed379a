"""UTC date and time arithmetic on epoch seconds. Results are independent of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Lag from event time to staging time, in microseconds. Can be negative because of clock skew.
CAPTURE_LAG_MICROS = "unix_micros(inserted_at) - binlog_timestamp * 1000000"


def period_number(epoch_seconds: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period that contains the timestamp, counting from the epoch."""
    return f"(({epoch_seconds} - pmod({epoch_seconds}, {period_seconds})) DIV {period_seconds})"


def period_start(epoch_seconds: str, period_seconds: int) -> str:
    return (
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {period_seconds}))"
    )


def utc_day(epoch_seconds: str) -> str:
    return f"date_from_unix_date(CAST({period_number(epoch_seconds, SECONDS_PER_DAY)} AS INT))"
