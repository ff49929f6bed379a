"""Test helper for measuring how many times a job scans its input."""


def track_rows_read(df):
    """Return the same data and an accumulator counting rows read. As with a micro-batch, filters are not pushed down."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        ),
        rows_read,
    )
