"""Distinct counts, quantiles and heavy hitters from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from tollbook.functions import measures, utc

REACH_TABLE = "daily_customer_sketches"

# Sketch sizes, chosen so that each documented error tolerance is at least six standard errors.
_HLL_LOG_BUCKETS = 15
_KLL_SIZE = 4096

_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt for two-stage merging, so that no single task merges every scan task's sketch of a hot key."""
    return spark_partition_id() % _MERGE_SALT_BUCKETS


def daily_customer_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per date and service, each at most about 16 KB."""
    return events.groupBy(
        utc.date_of().alias("event_date"), col("event_type").alias("service_type")
    ).agg(
        measures.event_count(),
        hll_sketch_agg("customer_id", _HLL_LOG_BUCKETS).alias("customers"),
    )


def estimate_customer_reach(
    sketches: DataFrame, periods: Column | None = None
) -> DataFrame:
    """Estimate distinct customers by service and period, to within 5%, using only the daily sketches.

    ``periods`` maps each ``event_date`` to the array of periods it belongs to. It defaults to the
    date's month and ``all``.
    """
    if periods is None:
        periods = array(utc.month_text(col("event_date")), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("service_type", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_charge_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate charge quantiles by service and plan. Each is an observed charge with at most 0.2% rank error.

    The KLL sketches store charges as integers scaled by 10^8, since a double lacks 18 digits of precision.
    """
    group_keys = ["service_type", "rate_plan_id"]
    quantiles = {
        f"p{p}_charge": f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D)"
        for p in percents
    }
    return (
        events.select(
            col("event_type").alias("service_type"),
            "rate_plan_id",
            "charge",
            _merge_salt().alias("lane"),
        )
        .groupBy(*group_keys, "lane")
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint(bigint(charge * 100000000), {_KLL_SIZE}) AS sketch"
            )
        )
        .groupBy(*group_keys)
        .agg(F.expr(f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"))
        .selectExpr(
            *group_keys,
            "kll_sketch_get_n_bigint(sketch) AS event_count",
            *(
                f"cast({expr} * 0.00000001 AS decimal(18, 8)) AS {name}"
                for name, expr in quantiles.items()
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every customer with at least ``min_share`` of a plan's events, and none with less than half of that.

    A frequent-items sketch that tracks m items has an error of at most 3.5/m of the plan's events. It is sized
    to keep the error under a quarter of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    capacity = round(15 / min_share)
    top_k = round(2 / min_share)
    return (
        events.select("rate_plan_id", "customer_id", _merge_salt().alias("lane"))
        .groupBy("rate_plan_id", "lane")
        .agg(
            measures.event_count(),
            F.expr(f"approx_top_k_accumulate(customer_id, {capacity}) AS sketch"),
        )
        .groupBy("rate_plan_id")
        .agg(
            F.sum("event_count").alias("plan_events"),
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .selectExpr(
            "rate_plan_id",
            "plan_events",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
        )
        .filter(col("count") >= col("plan_events") * (0.75 * min_share))
        .selectExpr(
            "rate_plan_id",
            "item AS customer_id",
            "plan_events",
            "count AS approx_events",
        )
    )
