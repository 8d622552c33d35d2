"""Schemas and key columns for usage events."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(18, 8)
MONEY_TOTAL_TYPE = DecimalType(28, 8)

# The nine columns of a usage record, in source file order.
USAGE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("event_start_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("rate_plan_id", LongType()),
        StructField("billing_flag_one", IntegerType()),
        StructField("billing_flag_two", IntegerType()),
        StructField("duration", DoubleType()),
        StructField("charge", MONEY_TYPE),
        StructField("month", StringType()),
    ]
)
USAGE_COLUMNS = tuple(USAGE_SCHEMA.fieldNames())

# Typed rows received in batches, not yet validated or loaded.
STAGED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("received_at", TimestampType()),
        *USAGE_SCHEMA,
    ]
)

# The natural key of an event. Rows with the same key are duplicates even if their detail columns differ.
EVENT_KEY_COLUMNS = (
    "customer_id",
    "event_start_time",
    "event_type",
    "rate_plan_id",
    "charge",
)
EVENT_DETAIL_COLUMNS = tuple(
    name for name in USAGE_COLUMNS if name not in EVENT_KEY_COLUMNS
)
# Key order for grouping, joining and sorting: sorts compare the first column cheaply, and timestamps rarely tie.
EVENT_KEY_TIME_FIRST = [
    "event_start_time",
    "customer_id",
    "event_type",
    "rate_plan_id",
    "charge",
]

# Row arrival order. Deduplication keeps the first occurrence of an event in this order.
FILE_ORDER = ("file_id", "line_no")
BATCH_ORDER = ("batch_id", "row_id")


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL column list in which every column is nullable."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
