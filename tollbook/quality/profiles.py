"""Data profiling for usage rows: range checks, month labels, cardinality and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tollbook.functions import measures, utc
from tollbook.schema import USAGE_COLUMNS
from tollbook.sources.local import create_local_df

_MONTH_LABEL_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])\z"


def count_range_violations(staged: DataFrame) -> DataFrame:
    """Count the rows per batch that violate each range or consistency rule."""
    is_valid_label = col("month").rlike(_MONTH_LABEL_PATTERN)
    rules = {
        "negative_duration": expr("duration < 0"),
        "negative_charge": expr("charge < 0"),
        "null_time": expr("event_start_time IS NULL"),
        "after_receipt": expr("event_start_time > received_at"),
        "null_label": expr("month IS NULL"),
        "malformed_label": ~is_valid_label,
        "label_mismatch": (col("month") != utc.month_of()) & is_valid_label,
    }
    violation_counts = [
        count_if(condition).alias(name) for name, condition in rules.items()
    ]
    return staged.groupBy("batch_id").agg(
        count("*").alias("row_count"), *violation_counts
    )


def reconcile_month_labels(events: DataFrame) -> DataFrame:
    """Aggregate events by event month and the provider's month label, and flag whether the two match."""
    return (
        events.groupBy(utc.month_start().alias("month_start"), "month")
        .agg(measures.event_count(), measures.customer_count(), measures.total_charge())
        .withColumn("event_month", utc.month_text(col("month_start")))
        .selectExpr(
            "event_month",
            "month",
            "month <=> event_month AS agrees",
            "event_count",
            "customer_count",
            "total_charge",
        )
    )


def profile_columns(
    df: DataFrame, columns: tuple[str, ...] = USAGE_COLUMNS
) -> DataFrame:
    """Return each column's null count, exact distinct count and the frequency of its most common value.

    All columns are profiled in a single scan, using one grouping set per column.
    """
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        expr("grouping_id() AS profiled"), expr("count(*) AS frequency")
    )
    has_value = " OR ".join(f"`{name}` IS NOT NULL" for name in columns)
    profiles = frequencies.groupBy("profiled").agg(
        expr("sum(frequency) AS row_count"),
        expr(f"sum(if({has_value}, 0, frequency)) AS null_count"),
        expr(f"count_if({has_value}) AS distinct_count"),
        expr(f"max(if({has_value}, frequency, 0)) AS top_count"),
    )
    # A grouping id has one bit per column, first column most significant. Only the profiled column's bit is 0.
    all_bits = 2 ** len(columns) - 1
    grouping_ids = [
        (all_bits - 2**bit, name) for bit, name in enumerate(reversed(columns))
    ]
    column_lookup = create_local_df(
        df.sparkSession, grouping_ids, "profiled bigint, column_name string"
    )
    return column_lookup.join(profiles, "profiled", "left").drop("profiled").fillna(0)


def find_orphan_keys(
    events: DataFrame, subscribers: DataFrame, rate_plans: DataFrame
) -> DataFrame:
    """Summarise usage for each customer and rate plan that is missing from its dimension table."""

    def summarise_orphans(
        dimension_name: str, key: str, dimension_df: DataFrame
    ) -> DataFrame:
        usage = events.groupBy(key).agg(
            measures.event_count(),
            measures.total_charge(),
            F.min("event_start_time").alias("first_seen"),
            F.max("event_start_time").alias("last_seen"),
        )
        orphans = usage.join(dimension_df, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )
        return orphans.select(lit(dimension_name).alias("dimension"), "*")

    orphan_customers = summarise_orphans("customer", "customer_id", subscribers)
    return orphan_customers.unionByName(
        summarise_orphans("rate_plan", "rate_plan_id", rate_plans)
    )
