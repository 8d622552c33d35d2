"""Standard measures, defined once to keep them consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count_if, expr, lit, when

from tollbook.schema import MONEY_TOTAL_TYPE

MAX_BILLABLE_DURATION = 10**9
MAX_CALL_SECONDS = 7 * 24 * 3600

# Services reported separately in profiles and plan comparisons; the rest are grouped as "other".
CORE_SERVICES = ("VOICE", "DATA", "SMS")


def event_count() -> Column:
    return expr("count(*) AS event_count")


def customer_count() -> Column:
    return expr("count(DISTINCT customer_id) AS customer_count")


def total_duration() -> Column:
    return expr("sum(duration) AS total_duration")


def total_charge() -> Column:
    return money_sum("charge").alias("total_charge")


def cast_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, since Spark widens decimal precision with every sum."""
    return amount.cast(MONEY_TOTAL_TYPE.simpleString())


def money_sum(amount: str | Column) -> Column:
    return cast_money(F.sum(amount))


def coalesce_zero(value: str | Column) -> Column:
    return coalesce(value, lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def has_billable_duration() -> Column:
    """Return true for billable durations, excluding null, NaN, negative and implausibly large values."""
    return expr(f"duration >= 0 AND duration <= {MAX_BILLABLE_DURATION}")


def billed_units() -> Column:
    """Return the duration rounded up to whole units, or null if it isn't billable."""
    return when(has_billable_duration(), ceil("duration"))


def is_valid_call() -> Column:
    """Return true for voice calls that are not refunds and have a positive duration up to ``MAX_CALL_SECONDS``."""
    return expr(
        f"event_type = 'VOICE' AND charge >= 0 AND duration > 0 AND duration <= {MAX_CALL_SECONDS}"
    )


def call_end() -> Column:
    """Return a call's exclusive end timestamp, with its duration rounded up to whole seconds."""
    return expr(
        "timestamp_micros(unix_micros(event_start_time) + ceil(duration) * 1000000)"
    )


def service_counts() -> list[Column]:
    """Return the aggregates ``voice_events``, ``data_events``, ``sms_events`` and ``other_events``."""
    service = col("event_type")
    core_counts = [
        count_if(service == name).alias(f"{name.lower()}_events")
        for name in CORE_SERVICES
    ]
    return [*core_counts, count_if(~service.isin(*CORE_SERVICES)).alias("other_events")]
