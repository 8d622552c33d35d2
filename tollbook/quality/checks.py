"""The two data quality checks applied on every run: missing values in recent events, and future-dated events.

An event is recent if its timestamp is in ``[as_of - lookback, as_of)``, and future-dated if it is strictly
after ``as_of``. An event with a null timestamp is neither, so ``missing_time`` is always 0; it is kept because
alert consumers expect the three-count message format. Issues are reported, never raised as exceptions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    format_string,
    greatest,
    lit,
    struct,
    when,
)

from tollbook.functions import utc
from tollbook.operators.skew import LookupTable

LOOKBACK = utc.DAY

_NULL_CHECK_COLUMNS = {
    "missing_customer_id": "customer_id",
    "missing_time": "event_start_time",
    "missing_event_type": "event_type",
}
_PROFILE_COLUMNS = (*_NULL_CHECK_COLUMNS, "total_rows_checked")

# Message templates for the two issue types.
_MISSING_VALUES_MESSAGE = "Missing values (cust/time/type): %d/%d/%d in %d recent rows."
_FUTURE_EVENTS_MESSAGE = "Future-dated events: %d."


def check_events(
    events: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Run both checks in a single scan of the latest events. Return one row with counts and an ``issues`` array."""
    latest_events = events.filter(
        col("event_start_time") >= utc.instant(utc.as_utc(as_of) - lookback)
    )
    return _run_checks(latest_events.withColumn("as_of", utc.instant(as_of)), lookback)


def check_batches(staged: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Run both checks per batch, using the batch's latest ``received_at`` as its ``as_of`` time."""
    batch_times = LookupTable.computed(
        staged.groupBy("batch_id").agg(F.max("received_at").alias("as_of"))
    )
    return _run_checks(
        batch_times.join(staged, ["batch_id"]), lookback, "batch_id", "as_of"
    )


def missing_values(
    events: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row with the number of recent events and their null counts for customer, time and type."""
    return check_events(events, as_of, lookback).select(*_PROFILE_COLUMNS)


def count_future_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the number of events after ``as_of``."""
    return events.filter(col("event_start_time") > utc.instant(as_of)).agg(
        F.count("*").alias("future_date_count")
    )


def missing_values_issue() -> Column:
    return _build_issue(
        "missing_values",
        greatest(*_NULL_CHECK_COLUMNS),
        format_string(_MISSING_VALUES_MESSAGE, *_PROFILE_COLUMNS),
    )


def future_events_issue() -> Column:
    count = col("future_date_count")
    return _build_issue(
        "future_events", count, format_string(_FUTURE_EVENTS_MESSAGE, count)
    )


def issues(*issue_exprs: Column) -> Column:
    """Build the ``issues`` array for a row of counts, with one (check_name, message) struct per failed check."""
    return array_compact(array(*issue_exprs)).alias("issues")


def _run_checks(
    events_with_as_of: DataFrame, lookback: timedelta, *keys: str
) -> DataFrame:
    is_recent = f"unix_micros(as_of) - unix_micros(event_start_time) BETWEEN 1 AND {utc.to_micros(lookback)}"
    counts = events_with_as_of.groupBy(*keys).agg(
        *(
            expr(f"count_if({is_recent} AND {column} IS NULL) AS {name}")
            for name, column in _NULL_CHECK_COLUMNS.items()
        ),
        expr(f"count_if({is_recent}) AS total_rows_checked"),
        expr("count_if(event_start_time > as_of) AS future_date_count"),
    )
    return counts.select("*", issues(missing_values_issue(), future_events_issue()))


def _build_issue(check_name: str, violation_count: Column, message: Column) -> Column:
    return when(
        violation_count > 0,
        struct(lit(check_name).alias("check_name"), message.alias("message")),
    )
