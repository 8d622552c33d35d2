"""Feed monitoring: volume anomalies, arrival delays, activity gaps and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lag, struct

from tollbook.functions import utc


def check_delivery_volumes(
    manifest: DataFrame, lines: DataFrame, baseline_files: int = 4, tolerance: int = 2
) -> DataFrame:
    """Classify each received file as empty, low, high or normal against the mean line count of the preceding files.

    A file is low or high if it deviates from that baseline by more than a factor of ``tolerance``.
    """
    # This unpartitioned window runs over the manifest (one row per file), not over individual lines.
    baseline_window = Window.orderBy("received_at", "file_id").rowsBetween(
        -baseline_files, -1
    )
    status_expr = f"""CASE
        WHEN line_count = 0 THEN 'empty'
        WHEN line_count * {tolerance} < baseline THEN 'low'
        WHEN line_count > baseline * {tolerance} THEN 'high'
        ELSE 'normal'
    END AS status"""
    return (
        manifest.filter("received_at IS NOT NULL")
        .join(
            lines.groupBy("file_id").agg(count("*").alias("line_count")),
            "file_id",
            "left",
        )
        .fillna(0, ["line_count"])
        .withColumn("baseline", avg("line_count").over(baseline_window))
        .selectExpr("file_id", "line_count", "baseline", status_expr)
    )


def profile_arrival_delays(staged: DataFrame) -> DataFrame:
    """Bucket each batch's rows by the delay from event time to arrival, and count its distinct event months."""
    day_micros = utc.to_micros(utc.DAY)
    delay_buckets = {
        "no_time": "delay IS NULL",
        "early": "delay < 0",
        "within_day": f"delay >= 0 AND delay <= {day_micros}",
        "within_week": f"delay > {day_micros} AND delay <= {7 * day_micros}",
        "within_month": f"delay > {7 * day_micros} AND delay <= {30 * day_micros}",
        "older": f"delay > {30 * day_micros}",
    }
    return (
        staged.withColumn(
            "delay", utc.micros_between("event_start_time", "received_at")
        )
        .groupBy("batch_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in delay_buckets.items()
            ),
            (F.max("delay") / utc.to_micros(utc.SECOND)).alias("max_delay_seconds"),
            count_distinct(utc.month_start()).alias("months_touched"),
        )
    )


def find_activity_gaps(events: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find gaps of at least ``min_hours`` consecutive empty hourly buckets between a service's events."""
    # Deduplicating to one row per service and hour bounds the window size regardless of event volume.
    active_hours = events.select(
        col("event_type").alias("service_type"),
        utc.bucket_start(utc.HOUR).alias("gap_end"),
    )
    service_window = Window.partitionBy("service_type").orderBy("gap_end")
    previous_hour_end = lag(utc.shift_timestamp("gap_end", utc.HOUR)).over(
        service_window
    )
    gap_hours = expr(
        f"(unix_micros(gap_end) - unix_micros(gap_start)) div {utc.to_micros(utc.HOUR)}"
    )
    return (
        active_hours.distinct()
        .select("service_type", previous_hour_end.alias("gap_start"), "gap_end")
        .withColumn("silent_hours", gap_hours)
        .filter(col("silent_hours") >= min_hours)
    )


def compute_distribution_drift(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the total variation distance between each batch's (service, plan) distribution and the stored one.

    Both distributions sum to 1, so the positive and negative differences in share have equal magnitude. Summing
    the positive ones needs only the categories in each batch, which avoids a cross join of batches and categories.
    """
    category_cols = ["event_type", "rate_plan_id"]
    stored_counts = (
        stored.groupBy(*category_cols)
        .count()
        .select(struct(*category_cols).alias("cell"), col("count").alias("stored_rows"))
    )
    stored_total = stored_counts.agg(F.sum("stored_rows")).scalar()
    batch_counts = (
        staged.groupBy("batch_id", *category_cols)
        .count()
        .select("batch_id", struct(*category_cols).alias("cell"), "count")
    )
    batch_sizes = batch_counts.groupBy("batch_id").agg(
        F.sum("count").alias("row_count")
    )
    return (
        batch_counts.join(batch_sizes, "batch_id")
        .join(stored_counts, "cell", "left")
        .withColumn(
            "excess",
            expr("count / row_count") - expr("coalesce(stored_rows, 0)") / stored_total,
        )
        .groupBy("batch_id", "row_count")
        .agg(
            expr("count_if(stored_rows IS NULL) AS new_cells"),
            expr("sum(if(excess < 0, 0, excess)) AS drift"),
        )
        .withColumn("drift", expr("if(drift > 1, 1, drift)"))
    )
