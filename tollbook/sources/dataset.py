"""Readers for an operator's dataset: a directory with one ``<table>.parquet`` per input table.

The named jobs (the ``jobs`` module of each package) take such a directory as input.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollbook.functions import utc
from tollbook.schema import STAGED_SCHEMA, USAGE_SCHEMA, to_ddl
from tollbook.storage.warehouse import Warehouse

# Timestamp of the dataset snapshot. The named jobs use it as the current time.
SNAPSHOT_TIME = datetime(2024, 8, 31, 12, tzinfo=UTC)

TABLE_SCHEMAS = {
    "usage_files": "file_id bigint, file_name string, received_at timestamp",
    "usage_lines": "file_id bigint, line_no bigint, raw_line string",
    "usage_corrections": "correction_id bigint, file_id bigint, line_no bigint, raw_line string",
    "usage_staged": to_ddl(STAGED_SCHEMA),
    "usage_facts": to_ddl(USAGE_SCHEMA),
    "rate_plans": (
        "rate_plan_id bigint, plan_name string, plan_family string, monthly_fee decimal(18,8), voice_allowance bigint"
    ),
    "plan_tariffs": (
        "rate_plan_id bigint, event_type string, valid_from timestamp, "
        "setup_fee decimal(18,8), unit_price decimal(18,8)"
    ),
    "subscribers": (
        "customer_id bigint, parent_id bigint, segment string, area string, activated_on date, "
        "spend_limit decimal(18,8), email string, payer_ref string"
    ),
    "subscriber_updates": (
        "change_id bigint, customer_id bigint, changed_at timestamp, is_deleted boolean, segment string, area string"
    ),
    "campaign_contacts": "campaign_id bigint, customer_id bigint, contacted_at timestamp, channel string",
    "customer_requests": (
        "request_id bigint, customer_id bigint, request_kind string, requested_at timestamp, "
        "period_from timestamp, period_to timestamp, remark string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_past_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events that start at or before the snapshot time."""
    return read_table(spark, data_dir, "usage_facts").filter(
        col("event_start_time") <= utc.instant(SNAPSHOT_TIME)
    )


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its fact table seeded from ``usage_facts``. The dataset is never modified."""
    warehouse = Warehouse.temporary(spark)
    warehouse.facts.insert(read_table(spark, data_dir, "usage_facts"), from_files=True)
    return warehouse
