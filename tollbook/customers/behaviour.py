"""Customer usage analytics: profiles, sessions, cohorts, plan migrations and campaign response."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    struct,
)

from tollbook.functions import measures, utc
from tollbook.operators.running import BlockSpec, as_of, with_running_aggregates
from tollbook.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    session_totals,
    with_session_start,
)
from tollbook.schema import EVENT_KEY_COLUMNS


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Return one row per customer with recency, frequency, service mix, spend and most-used plan by event count."""
    activity = events.groupBy("customer_id").agg(
        F.min("event_start_time").alias("first_seen"),
        F.max("event_start_time").alias("last_seen"),
        count_distinct(utc.date_of()).alias("active_days"),
        measures.event_count(),
        *measures.service_counts(),
        measures.total_charge(),
    )
    plan_stats = (
        events.groupBy("customer_id", "rate_plan_id")
        .count()
        .groupBy("customer_id")
        .agg(
            count("*").alias("plan_count"),
            F.expr("min(struct(-count, rate_plan_id)).rate_plan_id AS main_plan_id"),
        )
    )
    return activity.join(plan_stats, "customer_id")


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each customer's events into sessions in which consecutive events start at most ``gap`` apart."""
    return (
        with_session_start(build_activity_spans(events, gap, "event_type"), gap)
        .groupBy("customer_id", "session_start")
        .agg(*session_totals(), count_distinct("event_type").alias("service_count"))
        .select(
            "customer_id",
            "session_start",
            "last_event_time",
            "event_count",
            "service_count",
            "total_charge",
        )
    )


def build_cohorts(events: DataFrame) -> DataFrame:
    """Group customers into cohorts by the month of their first event, and report monthly activity and spend."""
    return (
        events.groupBy("customer_id", utc.month_start().alias("month_start"))
        .agg(F.sum("charge").alias("charge"))
        .withColumn(
            "cohort", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month_start")
        .agg(count("*").alias("active_customers"), measures.total_charge())
        # Every member is active in the cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            utc.month_text(col("cohort")).alias("cohort_month"),
            F.expr(
                "(year(month_start) - year(cohort)) * 12 + month(month_start) - month(cohort) AS months_since"
            ),
            "cohort_size",
            "active_customers",
            F.expr("active_customers / cohort_size AS active_share"),
            "total_charge",
        )
    )


def count_plan_migrations(events: DataFrame) -> DataFrame:
    """Count monthly plan migrations, inferred from each customer's consecutive events.

    If a customer has events on several plans at the same timestamp, the highest plan id breaks the tie.
    """
    usage = events.select(*EVENT_KEY_COLUMNS)
    with_previous = with_running_aggregates(
        usage,
        keys=["customer_id"],
        order=["event_start_time", desc("rate_plan_id")],
        aggregates={"previous": (F.max, struct("event_start_time", "rate_plan_id"))},
        blocks=BlockSpec.of_busy_keys(usage, "customer_id", "event_start_time"),
        include_current=False,
    )
    return (
        with_previous.filter(
            "previous.event_start_time < event_start_time AND previous.rate_plan_id <> rate_plan_id"
        )
        .groupBy(
            utc.month_of().alias("event_month"),
            col("previous.rate_plan_id").alias("from_plan_id"),
            col("rate_plan_id").alias("to_plan_id"),
        )
        .agg(count("*").alias("move_count"), measures.customer_count())
    )


def measure_campaign_effects(
    contacts: DataFrame, events: DataFrame, window_size: timedelta = timedelta(weeks=2)
) -> DataFrame:
    """For each campaign, compare usage in windows of ``window_size`` before and after each customer's first contact.

    Window totals are the differences between a customer's running totals at three boundaries per campaign,
    so each event is processed once regardless of how many campaigns overlap it.
    """
    boundaries = array(
        *(
            utc.shift_timestamp("contacted_at", offset * window_size - utc.MICROSECOND)
            for offset in (-1, 0, 1)
        )
    )
    probes = (
        contacts.dropna(subset=["customer_id", "contacted_at"])
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("contacted_at").alias("contacted_at"))
        .select(
            "campaign_id",
            "customer_id",
            posexplode(boundaries).alias("edge", "instant"),
        )
    )
    running_totals = as_of(
        probes,
        events.withColumnRenamed("event_start_time", "instant"),
        keys=["customer_id"],
        aggregates={"events": (F.sum, lit(1)), "charge": (F.sum, col("charge"))},
    )
    difference_exprs = {
        f"{measure}_{period}": f"CASE edge WHEN {index} THEN -{measure} WHEN {index + 1} THEN {measure} END"
        for measure in ("events", "charge")
        for index, period in enumerate(("before", "after"))
    }
    return (
        running_totals.groupBy("campaign_id", "customer_id")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in difference_exprs.items()
            )
        )
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS customers_reached"),
            F.expr("count_if(events_before > 0) AS active_before"),
            F.expr("count_if(events_after > 0) AS active_after"),
            F.expr("sum(events_before) AS events_before"),
            F.expr("sum(events_after) AS events_after"),
            measures.money_sum("charge_before").alias("charge_before"),
            measures.money_sum("charge_after").alias("charge_after"),
        )
    )
