"""Network capacity reports: active customers, peak concurrency and usage percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lead, sequence

from tollbook.functions import measures, utc
from tollbook.functions.keys import event_hash
from tollbook.operators.running import BlockSpec, with_running_aggregates


def active_customers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact rolling n-day distinct customer counts, as ``active_<n>d``, for each date with events.

    Each day a customer is active emits a +1 on that day and a -1 when the window expires or on their next active
    day, whichever comes first. A running sum of these deltas avoids exploding each day into 30 windows.
    """
    columns = [f"active_{days}d" for days in window_days]
    start_delta = f"struct(event_date, true AS has_events, {', '.join(f'1 AS {name}' for name in columns)})"
    end_deltas = [
        f"""struct(least(date_add(event_date, {days}), next_date) AS event_date, false AS has_events,
                   {", ".join(f"{-(name == expiring_column)} AS {name}" for name in columns)})"""
        for days, expiring_column in zip(window_days, columns, strict=True)
    ]
    date_window = Window.orderBy("event_date")
    return (
        events.select("customer_id", utc.date_of().alias("event_date"))
        .distinct()
        .withColumn(
            "next_date",
            lead("event_date").over(
                Window.partitionBy("customer_id").orderBy("event_date")
            ),
        )
        .selectExpr(f"inline(array({start_delta}, {', '.join(end_deltas)}))")
        .groupBy("event_date")
        .agg(
            expr("any(has_events) AS has_events"),
            *(F.sum(name).alias(name) for name in columns),
        )
        .withColumns({name: F.sum(name).over(date_window) for name in columns})
        .filter("has_events")
        .drop("has_events")
    )


def concurrent_call_peaks(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent voice calls per date and the earliest time it is reached.

    Calls are split at midnight, so each date is an independent sweep line over call start and end times.
    Ends sort before starts at the same timestamp, so back-to-back calls don't count as overlapping.
    """
    day_micros = utc.to_micros(utc.DAY)
    days_spanned = sequence(
        utc.bucket_index(utc.DAY), utc.bucket_index(utc.DAY, "last_moment")
    )
    start = f"greatest(event_start_time, timestamp_micros(day * {day_micros}))"
    deltas = (
        events.filter(measures.is_valid_call())
        .withColumn("call_end", measures.call_end())
        .withColumn("last_moment", utc.shift_timestamp("call_end", -utc.MICROSECOND))
        .withColumn("day", explode(days_spanned))
        .select(
            "day",
            event_hash().alias("call"),
            expr(f"stack(2, {start}, 1, call_end, -1) AS (instant, change)"),
        )
        .filter(f"unix_micros(instant) < (day + 1) * {day_micros}")
    )
    return (
        with_running_aggregates(
            deltas,
            ["day"],
            ["instant", "change", "call"],
            {"calls": (F.sum, col("change"))},
        )
        .groupBy("day")
        .agg(expr("min(struct(-calls AS negated, instant AS peak_time)) AS peak"))
        .selectExpr(
            "date_from_unix_date(int(day)) AS event_date",
            "-peak.negated AS peak_calls",
            "peak.peak_time",
        )
    )


def monthly_usage_percentiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of monthly usage units per customer, by service and plan.

    Percentiles are derived from a cumulative histogram, because Spark's built-in exact percentile
    would buffer all of a group's values in a single task's memory.
    """
    group_keys = ["service_type", "rate_plan_id"]
    histogram = (
        events.filter(measures.has_billable_duration())
        .filter("event_type IS NOT NULL AND rate_plan_id IS NOT NULL")
        .groupBy(
            col("event_type").alias("service_type"),
            "rate_plan_id",
            "customer_id",
            utc.month_start(),
        )
        .agg(F.sum(ceil("duration")).alias("units"))
        .groupBy(*group_keys, "units")
        .count()
    )
    group_sizes = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("customer_months")
    )
    # For values up to u, this gives about sqrt(u) blocks with O(sqrt(u)) distinct values each.
    block_spec = BlockSpec(expr("floor(sqrt(units))"))
    return (
        with_running_aggregates(
            histogram,
            group_keys,
            ["units"],
            {"position": (F.sum, col("count"))},
            block_spec,
        )
        .join(group_sizes, group_keys)
        .groupBy(*group_keys, "customer_months")
        .agg(
            *(
                expr(
                    f"min(if(position * 100 >= customer_months * {p}, units, NULL)) AS p{p}_units"
                )
                for p in percents
            ),
            F.max("units").alias("max_units"),
        )
    )
