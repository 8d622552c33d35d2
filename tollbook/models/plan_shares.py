"""Project customer counts per plan with a Markov chain fitted to month-to-month plan transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lead,
    lit,
    try_divide,
    when,
)

from tollbook.functions import utc
from tollbook.storage import scratch


def project_plan_shares(
    events: DataFrame, last_month: date, months_ahead: int = 12
) -> DataFrame:
    """Return the expected customer count per plan for each projected month after ``last_month``.

    Only events through that month are used. A plan with no observed transitions is treated as an absorbing state.
    """
    last_month = last_month.replace(day=1)
    month_end = utc.months_before(utc.midnight(last_month), -1)
    history = events.filter(col("event_start_time") < utc.instant(month_end))
    transitions = scratch.materialize(
        _compute_transition_probabilities(_count_plan_transitions(history, last_month))
    )

    # Each step is a sparse matrix-vector product. Earlier months are carried forward on each plan's self-loop.
    shares = transitions.filter("plan = next_plan").selectExpr(
        "plan", "double(starters) AS month_0"
    )
    for month in range(1, months_ahead + 1):
        prev_months = [
            expr(f"max(month_{m}) FILTER (WHERE plan = next_plan) AS month_{m}")
            for m in range(1, month)
        ]
        shares = (
            shares.join(transitions, "plan")
            .groupBy("next_plan")
            .agg(
                *prev_months, expr(f"sum(month_{month - 1} * chance) AS month_{month}")
            )
            .withColumnRenamed("next_plan", "plan")
        )
    month_cols = ", ".join(f"month_{month}" for month in range(1, months_ahead + 1))
    return shares.selectExpr("plan", f"posexplode(array({month_cols}))").selectExpr(
        "pos + 1 AS months_ahead", "plan AS rate_plan_id", "col AS expected_customers"
    )


def _count_plan_transitions(events: DataFrame, last_month: date) -> DataFrame:
    """Count customer-months by month-end ``plan`` and the next calendar month's plan, which is null if inactive."""
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    has_next_month = lead("month_start").over(by_month) == add_months("month_start", 1)
    return (
        events.groupBy(
            "customer_id", utc.month_start().alias("month_start"), "rate_plan_id"
        )
        .agg(F.max("event_start_time").alias("last_used"))
        .repartition("customer_id")
        .groupBy("customer_id", "month_start")
        .agg(expr("max(struct(last_used, rate_plan_id)).rate_plan_id AS plan"))
        .withColumn("next_plan", when(has_next_month, lead("plan").over(by_month)))
        .groupBy("plan", "next_plan")
        .agg(
            expr("count(next_plan) AS moves"),
            expr(f"count_if(month_start = DATE '{last_month}') AS starters"),
        )
    )


def _compute_transition_probabilities(counts: DataFrame) -> DataFrame:
    """Compute each transition's probability as ``chance``.

    Every plan gets a self-loop, which holds its initial customer count in ``starters``.
    """
    total_outgoing = F.sum("moves").over(Window.partitionBy("plan"))
    return (
        counts.selectExpr(
            "plan",
            "stack(2, next_plan, moves, 0L, plan, 0L, starters) AS (next_plan, moves, starters)",
        )
        .filter("next_plan IS NOT NULL")
        .groupBy("plan", "next_plan")
        .agg(F.sum("moves").alias("moves"), F.sum("starters").alias("starters"))
        .withColumn("chance", coalesce(try_divide("moves", total_outgoing), lit(1.0)))
    )
