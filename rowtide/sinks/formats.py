"""File formats with read and write options that guarantee a lossless round trip."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.sql import identifier

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {**_TIMESTAMP_OPTIONS, "header": "true", "escape": '"'}


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | str,
        **options: str
    ) -> DataFrame:
        return (
            spark.read.format(self.name)
            .options(**self.read_options | options)
            .schema(schema)
            .load(path)
        )

    def write_and_read(
        self, df: DataFrame, path: str, *partition_columns: str
    ) -> DataFrame:
        """Write ``df`` to a new ``path`` and read it back as a downstream consumer would."""
        self.writer(df).partitionBy(*partition_columns).save(path)
        return self.read(df.sparkSession, path, df.schema).select(
            *map(identifier, df.columns)
        )


PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json",
    {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
)
# Nulls are written as empty fields and empty strings as "". Without a custom nullValue, both would be read as null.
CSV = FileFormat(
    "csv",
    {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"},
)
