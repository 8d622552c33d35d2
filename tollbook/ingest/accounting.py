"""Load reconciliation: deduplication metrics for staged rows, and fact table control totals and audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct

from tollbook.functions import measures, utc
from tollbook.functions.keys import event_key, has_complete_key
from tollbook.operators.dedup import (
    find_new_events,
    find_candidate_matches,
    count_duplicate_keys,
)
from tollbook.schema import (
    EVENT_DETAIL_COLUMNS,
    EVENT_KEY_COLUMNS,
    EVENT_KEY_TIME_FIRST,
    USAGE_COLUMNS,
)


def reconcile_row_counts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each batch's rows by outcome: incomplete, already stored, cross-batch or in-batch duplicate, or inserted.

    Instead of ranking rows, this takes the differences between plain counts of four nested sets: rows with
    a complete key, those not yet stored, those in their event's earliest batch, and one row per event.
    """
    completeness_counts = staged.groupBy("batch_id").agg(
        count_if(~has_complete_key()).alias("rows_incomplete"),
        count_if(has_complete_key()).alias("rows_staged"),
    )
    event_counts = (
        staged.filter(has_complete_key())
        .groupBy(*EVENT_KEY_TIME_FIRST, "batch_id")
        .count()
    )
    new_event_counts = find_new_events(
        event_counts, find_candidate_matches(stored, staged)
    )
    new_row_counts = new_event_counts.groupBy("batch_id").agg(
        F.sum("count").alias("unstored")
    )
    first_batch_counts = (
        new_event_counts.groupBy(*EVENT_KEY_TIME_FIRST)
        .agg(
            F.min("batch_id").alias("batch_id"),
            min_by("count", "batch_id").alias("count"),
        )
        .groupBy("batch_id")
        .agg(F.sum("count").alias("in_first_batch"), count("*").alias("rows_inserted"))
    )
    return (
        completeness_counts.join(new_row_counts, "batch_id", "left")
        .join(first_batch_counts, "batch_id", "left")
        .fillna(0, ["unstored", "in_first_batch", "rows_inserted"])
        .selectExpr(
            "batch_id",
            "rows_incomplete",
            "rows_staged",
            "rows_inserted",
            "rows_staged - rows_inserted AS duplicates",
            "rows_staged - unstored AS already_stored",
            "unstored - in_first_batch AS in_earlier_batch",
            "in_first_batch - rows_inserted AS repeated_in_batch",
        )
    )


def find_conflicting_duplicates(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Find events whose duplicates differ in flags, duration or label, where deduplication would lose data."""
    staged_variants = (
        staged.filter(has_complete_key())
        .groupBy(*USAGE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    # Stored events are unique, so an event can only have a conflict if it is also staged.
    existing = find_candidate_matches(stored, staged).select(
        *EVENT_KEY_TIME_FIRST, struct(*EVENT_DETAIL_COLUMNS).alias("kept")
    )
    is_stored_variant = " AND ".join(
        [
            "kept IS NOT NULL",
            *(f"kept.{name} <=> {name}" for name in EVENT_DETAIL_COLUMNS),
        ]
    )
    stored_count_sql = "int(any(kept IS NOT NULL))"
    return (
        staged_variants.join(existing, EVENT_KEY_TIME_FIRST, "left")
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            expr(f"sum(copies) + {stored_count_sql} AS copies"),
            expr(
                f"count_if(NOT ({is_stored_variant})) + {stored_count_sql} AS variants"
            ),
            expr("any(kept IS NOT NULL) AS is_stored"),
            expr("min(least(duration, kept.duration)) AS min_duration"),
            expr("max(greatest(duration, kept.duration)) AS max_duration"),
        )
        .filter("variants > 1")
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute fact table control totals by event month. ``key_count`` below ``event_count`` indicates duplicates."""
    return compute_monthly_totals(
        facts, measures.total_duration(), measures.total_charge()
    )


def compute_monthly_totals(facts: DataFrame, *aggs: Column) -> DataFrame:
    """Compute ``event_count``, the exact distinct ``key_count`` and the given aggregates for each event month."""
    totals = facts.groupBy("event_month").agg(
        measures.event_count(), count("event_uuid").alias("key_count"), *aggs
    )
    joined = totals.join(
        count_duplicate_keys(facts, "event_month"), "event_month", "left"
    )
    return joined.withColumn(
        "key_count", col("key_count") - measures.coalesce_zero("repeats")
    ).drop("repeats")


def audit_constraints(facts: DataFrame) -> DataFrame:
    """Check each month for violations of primary key constraints, which Parquet can't enforce.

    ``doubled_rows`` counts duplicates, which concurrent writers could create. ``wrong_keys`` counts keys
    that don't match their row's content. ``misplaced_rows`` counts rows in the wrong month partition,
    which both loads and retention would miss.
    """
    is_misplaced = ~col("event_month").eqNullSafe(utc.month_of())
    return (
        facts.groupBy(*EVENT_KEY_TIME_FIRST, "event_month")
        .agg(
            count("*").alias("copies"),
            count_if(col("event_uuid") == event_key()).alias("right_keys"),
        )
        .groupBy("event_month")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - 1) AS doubled_rows"),
            expr("sum(copies - right_keys) AS wrong_keys"),
            F.sum(col("copies") * is_misplaced.cast("int")).alias("misplaced_rows"),
        )
        .withColumn("is_sound", expr("doubled_rows + wrong_keys + misplaced_rows = 0"))
    )
