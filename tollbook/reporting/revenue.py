"""Revenue breakdowns and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, year

from tollbook.functions import measures, utc
from tollbook.operators.running import with_running_aggregates
from tollbook.operators.skew import repartition_by_key
from tollbook.storage import scratch


def build_usage_cube(events: DataFrame) -> DataFrame:
    """Build a usage cube over month label, service and plan, with exact distinct customer counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, service = 2, plan = 1), which distinguishes
    a subtotal from a null label. Events are pre-aggregated per customer before being expanded into the eight
    grouping sets. Each task counts its own customers, so the expanded rows are never shuffled.
    """
    dim_bits = {"month": 4, "service_type": 2, "rate_plan_id": 1}

    def aggregate_by_customer(usage: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("event_count", "duration", "charge")
        )
        return usage.groupBy("customer_id", *dim_bits).agg(*sums)

    event_measures = events.withColumn("service_type", col("event_type")).select(
        "customer_id", *dim_bits, lit(1).alias("event_count"), "duration", "charge"
    )
    return (
        aggregate_by_customer(
            repartition_by_key(event_measures, "customer_id", aggregate_by_customer)
        )
        # Use explode because Spark loses track of the partitioning by customer after DataFrame.cube.
        .withColumn("rolled_up", expr("explode(sequence(0, 7))"))
        .withColumns(
            {
                name: expr(f"if((rolled_up & {bit}) = 0, {name}, NULL)")
                for name, bit in dim_bits.items()
            }
        )
        .groupBy("rolled_up", *dim_bits)
        .agg(
            F.sum("event_count").alias("event_count"),
            measures.customer_count(),
            measures.total_duration(),
            measures.total_charge(),
        )
    )


def growth_by_service(events: DataFrame) -> DataFrame:
    """Return revenue, growth over the previous calendar month and year-to-date revenue by service and event month."""
    month_window = Window.partitionBy("service_type").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("service_type", year("month_start")).orderBy(
        "month_start"
    )
    previous_charge = F.max("total_charge").over(month_window.rangeBetween(-1, -1))
    return (
        events.groupBy(
            col("event_type").alias("service_type"),
            utc.month_start().alias("month_start"),
        )
        .agg(measures.total_charge())
        .withColumn("previous_charge", previous_charge)
        .select(
            "service_type",
            utc.month_text(col("month_start")).alias("event_month"),
            "total_charge",
            "previous_charge",
            measures.safe_ratio(
                expr("total_charge - previous_charge"), col("previous_charge")
            ).alias("growth"),
            measures.cast_money(F.sum("total_charge").over(ytd_window)).alias(
                "year_to_date_charge"
            ),
        )
    )


def top_customers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by spend for each plan and event month, breaking ties by lowest customer id."""
    # Spark also applies the row_number limit before the shuffle, so a hot plan doesn't overload one task.
    rank_window = Window.partitionBy("month_start", "rate_plan_id").orderBy(
        desc("total_charge"), "customer_id"
    )
    return (
        events.groupBy(
            utc.month_start().alias("month_start"), "rate_plan_id", "customer_id"
        )
        .agg(measures.total_charge(), measures.event_count())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("event_month", utc.month_text(col("month_start")))
        .select(
            "event_month",
            "rate_plan_id",
            "place",
            "customer_id",
            "total_charge",
            "event_count",
        )
    )


def spend_deciles(events: DataFrame) -> DataFrame:
    """Split customers into exact deciles by descending spend, and return each decile's revenue and cumulative share."""
    spend_df = scratch.materialize(
        events.groupBy("customer_id").agg(measures.money_sum("charge").alias("spend"))
    )
    window = Window.orderBy("decile")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = measures.safe_ratio(
        F.sum("total_charge").over(window), F.sum("total_charge").over(unbounded_window)
    )
    return (
        with_running_aggregates(
            spend_df, [], [desc("spend"), "customer_id"], {"place": (F.sum, lit(1))}
        )
        .withColumn("customers", spend_df.agg(count("*")).scalar())
        .groupBy(expr("int((place - 1) * 10 div customers + 1) AS decile"))
        .agg(
            count("*").alias("customer_count"),
            measures.money_sum("spend").alias("total_charge"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
        .withColumn("cumulative_share", share)
    )


def flag_breakdown(events: DataFrame) -> DataFrame:
    """Count total, free and refunded events by service and billing flags, with each group's share of its service."""
    by_flags = events.groupBy(
        col("event_type").alias("service_type"), "billing_flag_one", "billing_flag_two"
    ).agg(
        measures.event_count(),
        expr("count_if(charge = 0) AS free_count"),
        expr("count_if(charge < 0) AS refund_count"),
        measures.total_charge(),
    )
    by_service = events.groupBy(col("event_type").alias("service_type")).agg(
        count("*").alias("service_events")
    )
    return by_flags.join(by_service, "service_type").selectExpr(
        *by_flags.columns, "event_count / service_events AS share_of_service"
    )
