"""Revenue assurance checks: duplicate charges, overlapping calls, unmatched refunds and spend spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    unix_date,
)

from tollbook.functions import measures, utc
from tollbook.operators.running import BlockSpec, as_of, with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.schema import EVENT_KEY_COLUMNS
from tollbook.storage import scratch

# Events that match on these columns differ only by timestamp.
_CHARGE_MATCH_COLUMNS = [name for name in EVENT_KEY_COLUMNS if name != utc.EVENT_TIME]


def find_duplicate_charges(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Return positive charges that follow an otherwise identical charge by at most ``max_gap``."""
    charges = events.filter("charge > 0").select(*EVENT_KEY_COLUMNS)
    with_previous = with_running_aggregates(
        charges,
        keys=_CHARGE_MATCH_COLUMNS,
        order=["event_start_time"],
        aggregates={"previous_time": (F.max, col("event_start_time"))},
        blocks=BlockSpec.of_busy_keys(charges, "customer_id", "event_start_time"),
        include_current=False,
    )
    gap = utc.micros_between("previous_time", "event_start_time")
    return with_previous.withColumn("gap_micros", gap).filter(
        col("gap_micros") <= utc.to_micros(max_gap)
    )


def overlapping_calls(events: DataFrame) -> DataFrame:
    """Return calls that start while an earlier call by the same customer is still in progress.

    An overlap suggests a record rated twice with different values, or a cloned SIM. Ties on start time
    are broken by plan and charge. ``busy_until`` is the latest end time of the earlier calls.
    """
    calls = events.filter(measures.is_valid_call()).select(
        *EVENT_KEY_COLUMNS, measures.call_end().alias("call_end")
    )
    with_previous = with_running_aggregates(
        calls,
        keys=["customer_id"],
        order=["event_start_time", "rate_plan_id", "charge"],
        aggregates={"busy_until": (F.max, col("call_end"))},
        blocks=BlockSpec.of_busy_keys(calls, "customer_id", "event_start_time"),
        include_current=False,
    )
    overlap = utc.micros_between(
        "event_start_time", least("call_end", "busy_until")
    ) / utc.to_micros(utc.SECOND)
    return with_previous.filter("event_start_time < busy_until").withColumn(
        "overlap_seconds", overlap
    )


def match_refunds(
    events: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """For each refund, return the count and latest timestamp of matching charges in the ``lookback`` window.

    The count is the difference between the running counts at the refund and just before the window starts.
    This avoids joining refunds to charges, since one customer can have millions of matching charges.
    """
    negated_charge = -col("charge")
    refunds = scratch.materialize(
        events.filter("charge < 0")
        .select(*EVENT_KEY_COLUMNS)
        .withColumn("charge", negated_charge)
    )
    candidates = LookupTable.of(refunds.select(*_CHARGE_MATCH_COLUMNS).distinct()).join(
        events, _CHARGE_MATCH_COLUMNS, "semi"
    )
    charges = scratch.materialize(
        candidates.select(
            *_CHARGE_MATCH_COLUMNS, col("event_start_time").alias("instant")
        )
    )
    before_lookback = utc.shift_timestamp(
        "event_start_time", -lookback - utc.MICROSECOND
    )
    running_counts = as_of(
        refunds.withColumn(
            "instant", explode(array(before_lookback, "event_start_time"))
        ),
        charges,
        keys=_CHARGE_MATCH_COLUMNS,
        aggregates={"charges": (F.sum, lit(1)), "latest": (F.max, col("instant"))},
    )
    return (
        running_counts.fillna(0, ["charges"])
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            expr("max(charges) - min(charges) AS candidate_count"),
            F.max("latest").alias("original_time"),
        )
        .withColumn("charge", negated_charge)
        .withColumn(
            "original_time", expr("if(candidate_count > 0, original_time, NULL)")
        )
    )


def detect_spend_spikes(
    events: DataFrame,
    factor: int = 5,
    lookback_days: int = 28,
    min_history_days: int = 5,
) -> DataFrame:
    """Return days on which a customer's spend exceeds ``factor`` times their mean over recent active days."""
    # Aggregating first limits the window to one row per day, regardless of the customer's event count.
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        events.groupBy("customer_id", utc.date_of().alias("event_date"))
        .agg(measures.money_sum("charge").alias("day_charge"))
        .withColumns(
            {
                "history_days": count("*").over(history_window).cast("int"),
                "history_charge": measures.cast_money(
                    F.sum("day_charge").over(history_window)
                ),
            }
        )
        .filter(f"history_days >= {min_history_days} AND history_charge > 0")
        # Casting to smallint keeps the product's precision within 38 digits, so Spark doesn't round it.
        .filter(f"day_charge * smallint(history_days) > history_charge * {factor}")
    )
