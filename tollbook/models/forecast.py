"""Forecast daily event volume from its weekly seasonality and its recent level.

A weekday's typical volume is the interquartile mean of its past counts, which is robust to outages and
spikes; older days are down-weighted. Long gaps with no events for any service aren't zero-filled, so an
isolated old row doesn't bias the result. The level is the median ratio of recent days to their typical volume,
which lets the forecast follow growth and decline.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    median,
)

from tollbook.functions import utc
from tollbook.storage import scratch


def forecast_daily_events(
    events: DataFrame,
    origin: date,
    horizon_days: int = 14,
    half_life_days: int = 120,
    level_days: int = 28,
) -> DataFrame:
    """Forecast each service's daily event count starting at ``origin``, training only on earlier dates.

    For evaluation, each row also has ``actual_events`` and ``naive_events``, a baseline that repeats the last week.
    """
    # The day column is the offset in days from the forecast origin.
    daily_counts = scratch.materialize(
        events.filter(
            col("event_start_time")
            < utc.instant(utc.midnight(origin) + horizon_days * utc.DAY)
        )
        .groupBy(
            col("event_type").alias("service_type"),
            datediff(utc.date_of(), lit(origin)).alias("day"),
        )
        .count()
    )
    recent_days = f"sequence(greatest(least(first_day, -7), -{max(level_days, 7)}), {horizon_days - 1})"
    calendar = (
        daily_counts.groupBy("service_type")
        .agg(F.min("day").alias("first_day"))
        .filter("first_day < 0")
        .withColumn(
            "busy_days", daily_counts.filter("day < 0").agg(collect_set("day")).scalar()
        )
        .withColumn(
            "day",
            expr(
                f"explode(array_union(filter(busy_days, day -> day >= first_day), {recent_days}))"
            ),
        )
        .join(daily_counts, ["service_type", "day"], "left")
        .selectExpr("service_type", "day", "coalesce(count, 0) AS actual_events")
        .withColumn("weight", expr(f"if(day < 0, pow(2, day / {half_life_days}), 0)"))
    )
    by_service = Window.partitionBy("service_type")
    by_weekday = Window.partitionBy("service_type", expr("pmod(day, 7)"))
    total, cumulative = (
        F.sum("weight").over(w)
        for w in (by_weekday, by_weekday.orderBy("actual_events", "day"))
    )
    iqr_weight = least(cumulative, 0.75 * total) - greatest(
        cumulative - col("weight"), 0.25 * total
    )
    recent_ratio = expr(
        f"if(day BETWEEN -{level_days} AND -1, (actual_events + 1) / (typical + 1), NULL)"
    )
    return (
        calendar.withColumn("share", greatest(iqr_weight, lit(0)) / (total / 2))
        .withColumn(
            "typical", F.round(F.sum(expr("share * actual_events")).over(by_weekday), 6)
        )
        .withColumn(
            "naive_events",
            F.max(expr("if(day BETWEEN -7 AND -1, actual_events, NULL)")).over(
                by_weekday
            ),
        )
        .withColumn(
            "forecast_events", col("typical") * median(recent_ratio).over(by_service)
        )
        .filter("day >= 0")
        .withColumn("event_date", date_add(lit(origin), "day"))
        .select(
            "service_type",
            "event_date",
            "actual_events",
            "naive_events",
            "forecast_events",
        )
    )
