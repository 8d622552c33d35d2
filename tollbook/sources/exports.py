"""CSV exports for consumers outside the warehouse. An export never overwrites an existing directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook.schema import USAGE_COLUMNS

# Spark's defaults trim whitespace, truncate timestamps to milliseconds and escape quotes with a backslash.
_LOSSLESS_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header, in a format that round-trips through ``read_csv``."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS, header="true").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, parsing unquoted empty fields as null and quoted ones as empty strings."""
    # The reader converts any value equal to nullValue to null, so use a sentinel that won't occur in the data.
    reader = spark.read.schema(schema).options(
        **_LOSSLESS_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, header=True, multiLine=True)


def write_delivery(events_df: DataFrame, folder: str) -> None:
    """Export events in the provider's format, as a single delivery that can be re-ingested."""
    events_df.select(*USAGE_COLUMNS).write.options(**_LOSSLESS_CSV_OPTIONS).csv(folder)
