"""Monthly bills, corrections for late-arriving events, and plan allowance overages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from tollbook.functions import measures, utc
from tollbook.operators.running import BlockSpec, with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.schema import EVENT_KEY_COLUMNS
from tollbook.storage import scratch

BILL_TABLE = "monthly_bills"


def monthly_bills(events: DataFrame, rate_plans: DataFrame) -> DataFrame:
    """Compute one bill per customer and event month from charges, refunds and the fee of the month's last plan.

    Amounts keep eight decimal places; only ``amount_due`` is rounded, once, to cents.
    """
    return _compute_bills(_aggregate_usage_by_plan(events), rate_plans)


def compute_bill_corrections(
    stored_events: DataFrame, late_events: DataFrame, rate_plans: DataFrame
) -> DataFrame:
    """Compute bill adjustments for late-arriving events that aren't stored yet, recomputing only affected bills.

    ``billed_amount`` is null where the customer had no bill. A late event can also change a month's last
    plan and therefore its fee, so ``adjustment`` is not simply the sum of the late charges.
    """
    bill_keys = ["customer_id", "event_month"]
    late_usage = scratch.materialize(
        late_events.select(*EVENT_KEY_COLUMNS, utc.month_of().alias("event_month"))
    )
    stored_usage = stored_events.select(
        *EVENT_KEY_COLUMNS, utc.month_of().alias("event_month")
    )
    affected_keys = LookupTable.computed(late_usage.select(*bill_keys).distinct())
    billed_usage = scratch.materialize(
        _aggregate_usage_by_plan(affected_keys.join(stored_usage, bill_keys, "semi"))
    )
    original_bills = _compute_bills(billed_usage, rate_plans).selectExpr(
        *bill_keys, "event_count AS billed_events", "amount_due AS billed_amount"
    )
    return (
        _compute_bills(
            billed_usage.unionByName(_aggregate_usage_by_plan(late_usage)), rate_plans
        )
        .join(original_bills, bill_keys, "left")
        .selectExpr(
            *bill_keys,
            "event_count - coalesce(billed_events, 0) AS late_events",
            "billed_amount",
            "amount_due AS corrected_amount",
            "cast(amount_due - coalesce(billed_amount, 0) AS decimal(28, 2)) AS adjustment",
        )
    )


def find_allowance_overages(events: DataFrame, rate_plans: DataFrame) -> DataFrame:
    """Return monthly voice overages per customer and plan, with the start time of the first call over the allowance."""
    group_keys = ["customer_id", "rate_plan_id", "month_start", "voice_allowance"]
    calls = events.filter("event_type = 'VOICE' AND charge >= 0").filter(
        measures.has_billable_duration()
    )
    calls_with_allowance = (
        LookupTable.of(rate_plans.select("rate_plan_id", "voice_allowance").dropna())
        .join(calls, ["rate_plan_id"])
        .withColumn("month_start", utc.month_start())
        .select(*group_keys, "event_start_time", "duration", "charge")
    )
    blocks = BlockSpec.of_busy_keys(calls, "customer_id", "event_start_time")
    return (
        with_running_aggregates(
            calls_with_allowance,
            group_keys,
            ["event_start_time"],
            {"seconds": (F.sum, ceil("duration"))},
            blocks,
        )
        .filter("seconds > voice_allowance")
        .groupBy(*group_keys)
        .agg(
            F.max("seconds").alias("used_seconds"),
            F.min("event_start_time").alias("exceeded_at"),
        )
        .select(
            "customer_id",
            "rate_plan_id",
            utc.month_text(col("month_start")).alias("event_month"),
            "used_seconds",
            expr("used_seconds - voice_allowance AS excess_seconds"),
            "exceeded_at",
        )
    )


def _aggregate_usage_by_plan(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "customer_id", utc.month_start().alias("month_start"), "rate_plan_id"
    ).agg(
        F.max("event_start_time").alias("last_used"),
        measures.event_count(),
        expr("sum(greatest(charge, 0)) AS usage_charge"),
        expr("sum(least(charge, 0)) AS refunds"),
    )


def _compute_bills(usage_by_plan: DataFrame, rate_plans: DataFrame) -> DataFrame:
    monthly_usage = usage_by_plan.groupBy(
        "customer_id", utc.month_text(col("month_start")).alias("event_month")
    ).agg(
        expr("max(struct(last_used, rate_plan_id)).rate_plan_id AS rate_plan_id"),
        F.sum("event_count").alias("event_count"),
        measures.money_sum("usage_charge").alias("usage_charge"),
        measures.money_sum("refunds").alias("refunds"),
    )
    fees = LookupTable.of(rate_plans.select("rate_plan_id", "monthly_fee"))
    return fees.join(monthly_usage, ["rate_plan_id"], "left").selectExpr(
        "*",
        "cast(usage_charge + refunds + coalesce(monthly_fee, 0) AS decimal(28, 2)) AS amount_due",
    )
