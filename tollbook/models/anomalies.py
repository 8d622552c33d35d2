"""Rank customer-days that deviate from the customer's normal behaviour, for fraud review.

Each day is compared with a leave-one-out baseline of the same customer's days, so an outlier can't inflate its
own baseline. The baseline is shrunk towards the customer's segment, which dominates when history is short.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, pmod, try_divide

from tollbook.functions import measures, utc
from tollbook.operators.running import with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

NIGHT_END_HOUR = 5
HOURS_PER_BAND = 4

# Use a log scale so that a doubling counts the same for small and large customers.
_AMOUNT_SIGNALS = {
    "volume": "log1p(event_count)",
    "night_use": "log1p(night_events)",
    "service_mix": "log1p(other_events)",
    "spend": "log1p(greatest(double(total_charge), 0))",
}
# A shift is the total variation distance between a day's event distribution and that of the customer's other days.
_SHIFT_SIGNALS = {
    "service_shift": [
        f"{service.lower()}_events" for service in (*measures.CORE_SERVICES, "other")
    ],
    "hour_shift": [f"band_{band}" for band in range(24 // HOURS_PER_BAND)],
}
# Per signal: the weight of the segment prior, in customer-days, and the baseline's variance floor,
# which keeps a small change to a constant history from getting an infinite z-score.
_SIGNALS = dict.fromkeys(_AMOUNT_SIGNALS, (5, 0.1)) | dict.fromkeys(
    _SHIFT_SIGNALS, (2, 0.04)
)


def score_customer_days(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute an anomaly score for every active customer-day.

    ``<signal>_z`` is the signal's z-score against its baseline. ``anomaly_score`` is the L2 norm of
    the positive z-scores, and ``main_signal`` names the signal with the highest z-score.
    """
    daily_signals = scratch.materialize(_compute_daily_signals(events, subscribers))
    segment_stats = daily_signals.groupBy("peer_group").agg(
        *(
            F.expr(
                f"struct(avg({name}) AS mean, avg({name} * {name}) AS square) AS peer_{name}"
            )
            for name in _SIGNALS
        )
    )
    customer_window = Window.partitionBy("customer_id")
    customer_sums = {"other_days": count("*").over(customer_window) - 1}
    z_scores = []
    for name, (prior, min_variance) in _SIGNALS.items():
        customer_sums[f"sum_{name}"] = F.sum(name).over(customer_window)
        customer_sums[f"squares_{name}"] = F.sum(F.expr(f"{name} * {name}")).over(
            customer_window
        )
        mean = f"(sum_{name} - {name} + {prior} * peer_{name}.mean) / (other_days + {prior})"
        mean_square = f"(squares_{name} - {name} * {name} + {prior} * peer_{name}.square) / (other_days + {prior})"
        variance = f"greatest({mean_square} - pow({mean}, 2), {min_variance})"
        z_scores.append(f"({name} - {mean}) / sqrt({variance}) AS {name}_z")
    squared_norm = " + ".join(f"pow(greatest({name}_z, 0), 2)" for name in _SIGNALS)
    signal_structs = ", ".join(
        f"struct({name}_z AS z, '{name}' AS name)" for name in _SIGNALS
    )
    return (
        LookupTable.computed(segment_stats)
        .join(daily_signals.withColumns(customer_sums), ["peer_group"])
        .selectExpr(
            "customer_id",
            "event_date",
            "segment",
            "event_count",
            "total_charge",
            *z_scores,
        )
        .selectExpr(
            "*",
            f"sqrt({squared_norm}) AS anomaly_score",
            f"greatest({signal_structs}).name AS main_signal",
        )
    )


def build_review_queue(scored_days: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return the days scoring at least ``min_score``, with a ``review_rank`` where 1 is the most anomalous."""
    order = [desc("anomaly_score"), "customer_id", "event_date"]
    flagged = scratch.materialize(scored_days.filter(col("anomaly_score") >= min_score))
    ranked = with_running_aggregates(
        flagged, [], order, {"review_rank": (F.sum, lit(1))}
    )
    return ranked.select("review_rank", *scored_days.columns)


def _compute_daily_signals(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    is_night = pmod(utc.bucket_index(utc.HOUR), lit(24)) < NIGHT_END_HOUR
    hour_band = pmod(
        utc.bucket_index(HOURS_PER_BAND * utc.HOUR), lit(24 // HOURS_PER_BAND)
    )
    return (
        events.groupBy("customer_id", utc.date_of().alias("event_date"))
        .agg(
            measures.event_count(),
            measures.total_charge(),
            count_if(is_night).alias("night_events"),
            *measures.service_counts(),
            *(
                count_if(hour_band == i).alias(name)
                for i, name in enumerate(_SHIFT_SIGNALS["hour_shift"])
            ),
        )
        .withColumns(
            {
                name: _total_variation_distance(count_cols)
                for name, count_cols in _SHIFT_SIGNALS.items()
            }
        )
        .join(subscribers.select("customer_id", "segment"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "event_date",
            "segment",
            "coalesce(lower(trim(segment)), '') AS peer_group",
            "event_count",
            "total_charge",
            *(f"{expr} AS {name}" for name, expr in _AMOUNT_SIGNALS.items()),
            *_SHIFT_SIGNALS,
        )
    )


def _total_variation_distance(count_cols: list[str]) -> Column:
    """Return the total variation distance between a day and the customer's other days, or 0 if there are none."""

    def sum_other_days(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("customer_id")) - col(name)

    baseline = {
        name: try_divide(sum_other_days(name), sum_other_days("event_count"))
        for name in count_cols
    }
    return measures.coalesce_zero(
        sum(F.abs(col(c) / col("event_count") - baseline[c]) for c in count_cols) / 2
    )
