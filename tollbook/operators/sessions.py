"""Sessionization: grouping a customer's events into sessions of continuous activity.

Events are first pre-aggregated into *spans*, one per customer and time bucket. The bucket width equals the
inactivity gap that ends a session, so a span never belongs to two sessions. The rows per customer are then
bounded by the time range rather than by event volume, which is small enough for a window function.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tollbook.functions import measures, utc
from tollbook.operators.skew import repartition_by_key

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame, gap: timedelta, *group_cols: str
) -> DataFrame:
    """Aggregate events into spans with ``first_event_time``, ``last_event_time``, event count and total charge.

    The result is partitioned by customer into partitions of bounded size, ready to be merged into sessions.
    """

    def merge_spans(spans: DataFrame) -> DataFrame:
        return (
            spans.groupBy(
                "customer_id",
                utc.bucket_index(gap, "first_event_time").alias("slot"),
                *group_cols,
            )
            .agg(F.min("first_event_time").alias("first_event_time"), *session_totals())
            .drop("slot")
        )

    single_event_spans = events.select(
        "customer_id",
        *group_cols,
        col("event_start_time").alias("first_event_time"),
        col("event_start_time").alias("last_event_time"),
        lit(1).alias("event_count"),
        col("charge").alias("total_charge"),
    )
    return merge_spans(
        repartition_by_key(single_event_spans, "customer_id", merge_spans)
    )


def with_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Label each span with the start of its session. Spans may overlap and may be whole sessions."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_event_time")
    active_until = F.max("last_event_time").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = utc.micros_between(
        active_until, "first_event_time"
    ) <= utc.to_micros(gap)
    marked_spans = spans.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("first_event_time"))
    )
    return marked_spans.withColumn(
        "session_start", F.max("session_start").over(customer_window)
    )


def session_totals() -> list[Column]:
    """Return the aggregate expressions that merge the spans of one session."""
    return [
        F.max("last_event_time").alias("last_event_time"),
        F.sum("event_count").alias("event_count"),
        measures.money_sum("total_charge").alias("total_charge"),
    ]
