"""Infer missing values in staged rows from stored events, so the rows need not be quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tollbook.operators.running import as_of
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


def infer_missing_plans(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Propose a plan for rows with a customer and time but no plan, via an as-of join to the customer's stored events.

    Adds ``proposed_plan_id`` from the latest event at or before the row's time (ties go to the highest plan ID)
    and ``plan_seen_at``, that event's timestamp, to indicate freshness. Both are null if there is no such event.
    """
    missing_plans = staged.filter(
        "rate_plan_id IS NULL AND customer_id IS NOT NULL AND event_start_time IS NOT NULL"
    )
    plan_history = (
        LookupTable.computed(missing_plans.select("customer_id").distinct())
        .join(stored, ["customer_id"], "semi")
        .groupBy("customer_id", col("event_start_time").alias("instant"))
        .agg(F.max("rate_plan_id").alias("rate_plan_id"))
    )
    matched = as_of(
        missing_plans.withColumn("instant", col("event_start_time")),
        scratch.materialize(plan_history),
        keys=["customer_id"],
        aggregates={"latest": (F.max, struct("instant", "rate_plan_id"))},
    )
    return matched.selectExpr(
        *staged.columns,
        "latest.rate_plan_id AS proposed_plan_id",
        "latest.instant AS plan_seen_at"
    )
