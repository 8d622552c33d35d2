"""Streaming aggregations and data quality checks over staged rows.

None of them uses a watermark: late events always update their totals, and future-dated events never
close a window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.ingest.ledger import ProcessedEventStore
from tollbook.quality.checks import LOOKBACK
from tollbook.reporting.summary import UsageSummary
from tollbook.session import overridden
from tollbook.storage.increments import UpsertTable, prune_partitions
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming import runner

DISTRIBUTION_TABLE = "live_usage_distribution"
HOURLY_TABLE = "hourly_usage"
QUALITY_TABLE = "quality_windows"

_HOURLY_STATE_PARTITIONS = 4
_HOURLY_SCHEMA = "hour_start timestamp, plan_family string, event_count bigint, total_charge decimal(28,8)"
_QUALITY_COUNT_EXPRS = {
    "total_rows_checked": "count(*)",
    "missing_customer_id": "count_if(customer_id IS NULL)",
    "missing_event_type": "count_if(event_type IS NULL)",
}


def maintain_usage_distribution(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain usage by service and rate plan from deduplicated events, with exact customer counts."""
    summary = UsageSummary(
        warehouse, DISTRIBUTION_TABLE, ["service_type", "rate_plan_id"]
    )
    return runner.start(staged, warehouse, DISTRIBUTION_TABLE, summary.refresh, every)


def maintain_hourly_usage(
    warehouse: Warehouse,
    staged: DataFrame,
    rate_plans: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain event counts and revenue by hour and plan family, upserting only the rows that change."""
    processed_events = ProcessedEventStore(warehouse, HOURLY_TABLE)
    schema = StructType.fromDDL(_HOURLY_SCHEMA)
    table = UpsertTable(
        warehouse,
        HOURLY_TABLE,
        schema,
        ["hour_start", "plan_family"],
        utc.month_of("hour_start"),
    )

    def process_batch(increment: int, batch_df: DataFrame) -> None:
        events = processed_events.admit(increment, batch_df).withColumnRenamed(
            "event_month", "period"
        )
        existing_totals = table.before(
            increment, lambda df: prune_partitions(df, events, "period")
        )
        batch_totals = (
            events.groupBy(
                utc.bucket_start(utc.HOUR).alias("hour_start"), "rate_plan_id"
            )
            .agg(measures.event_count(), measures.total_charge())
            .join(rate_plans, "rate_plan_id", "left")
            .selectExpr(*table.keys, "event_count", "total_charge", "true AS is_new")
        )
        merged_totals = (
            batch_totals.unionByName(existing_totals.withColumn("is_new", lit(False)))
            .groupBy(*table.keys)
            .agg(
                F.sum("event_count").alias("event_count"),
                measures.money_sum("total_charge").alias("total_charge"),
                expr("any(is_new) AS is_changed"),
            )
        )
        table.upsert(increment, merged_totals.filter("is_changed"))

    return runner.start(staged, warehouse, HOURLY_TABLE, process_batch, every)


def maintain_quality_windows(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain missing-value counts over a 24-hour window that slides hourly. Rows are not deduplicated.

    Spark's streaming state holds one row per hour. These hourly aggregates, rather than individual
    events, are then exploded into the 24 windows that contain them.
    """
    hourly_counts = (
        staged.filter("event_start_time IS NOT NULL")
        .groupBy(utc.bucket_index(utc.HOUR).alias("hour"))
        .agg(
            *(
                expr(f"{count_expr} AS {name}")
                for name, count_expr in _QUALITY_COUNT_EXPRS.items()
            )
        )
    )

    def process_batch(_: int, hourly_df: DataFrame) -> None:
        windows = (
            hourly_df.withColumn(
                "end_hour",
                expr(f"explode(sequence(hour + 1, hour + {LOOKBACK // utc.HOUR}))"),
            )
            .groupBy(
                expr(
                    f"timestamp_micros(end_hour * {utc.to_micros(utc.HOUR)}) AS window_end"
                )
            )
            .agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNT_EXPRS))
            .withColumn(
                "has_issue", expr("missing_customer_id > 0 OR missing_event_type > 0")
            )
        )
        warehouse.replace(QUALITY_TABLE, windows)

    # The number of state store partitions is fixed by the shuffle partition count when the query first starts.
    with overridden(
        staged.sparkSession,
        {"spark.sql.shuffle.partitions": str(_HOURLY_STATE_PARTITIONS)},
    ):
        return runner.start(
            hourly_counts,
            warehouse,
            QUALITY_TABLE,
            process_batch,
            every,
            output_mode="complete",
        )
