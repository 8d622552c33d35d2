"""Predict which active customers are about to churn.

The model is trained on historical snapshots whose outcome is already known at scoring time. Features describe
the weeks before a snapshot, and the label is whether the customer had no events in the weeks after it. Snapshots
are taken every half horizon across the whole history, and older ones are down-weighted.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, greatest, lit

from tollbook.functions import utc
from tollbook.storage import scratch

# Inactivity is a stronger signal for a customer who used to be active often, hence the interaction term.
_FEATURES = {
    "silence": "silent_days / horizon",
    "log_silence": "log1p(silent_days)",
    "log_active_days": "log(active_days)",
    "log_recent_days": "log1p(recent_days)",
    "log_events": "log(events)",
    "log_days_missed": "log1p(silent_days * active_days / (known_days - silent_days + 7))",
    "acquaintance": "known_days / horizon",
}
_MIN_WEIGHT = 1e-4


def score_churn(
    events: DataFrame,
    scoring_date: date,
    horizon_days: int = 60,
    half_life_days: int = 60,
) -> DataFrame:
    """Predict a ``churn_probability`` for each customer active in the ``horizon_days`` before ``scoring_date``.

    ``churned`` is the true label: no events in the ``horizon_days`` starting on that date. It is included for
    evaluation only; the model never sees events on or after the scoring date.
    """
    snapshots, training_counts = scratch.materialize_with_metric(
        _build_feature_snapshots(events, scoring_date, horizon_days),
        F.expr("array(count_if(lag > 0 AND churned), count_if(lag > 0))"),
    )
    num_churned, num_examples = training_counts
    features = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(snapshots)
    scoring_set = features.filter("lag = 0")
    if 0 < num_churned < num_examples:
        # Fit logistic regression by iteratively reweighted least squares (IRLS), which needs only a few passes.
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3,
            tol=1e-3,
            weightCol="weight",
            predictionCol="churn_probability",
        )
        weight = greatest(F.pow(0.5, col("lag") / half_life_days), lit(_MIN_WEIGHT))
        train_set = features.filter("lag > 0").withColumns(
            {"label": col("churned").cast("double"), "weight": weight}
        )
        model = regression.fit(train_set)
        scored = model.transform(scoring_set)
    else:
        scored = scoring_set.withColumn(
            "churn_probability", lit((num_churned + 1) / (num_examples + 2))
        )
    return scored.select("customer_id", "churned", "churn_probability")


def _build_feature_snapshots(
    events: DataFrame, scoring_date: date, horizon: int
) -> DataFrame:
    """Build features and labels for the customers active as of ``lag`` days before the scoring date.

    The lags are 0, then every step from ``horizon`` onwards. Each day is exploded only to the few nearby snapshots.
    """
    step = max(horizon // 2, 1)
    step_indices = f"sequence(greatest(0, (-day - {2 * horizon}) div {step}), greatest(0, -day div {step}))"
    lags = F.expr(
        f"array_prepend(transform({step_indices}, number -> {horizon} + number * {step}), 0)"
    )
    time_of_day = utc.micros_between(
        utc.bucket_start(utc.DAY), "event_start_time"
    ) / utc.to_micros(utc.DAY)
    daily_activity = (
        events.withColumn("day", datediff(utc.date_of(), lit(scoring_date)))
        .filter(
            col(utc.EVENT_TIME)
            < utc.instant(utc.midnight(scoring_date) + horizon * utc.DAY)
        )
        .groupBy("customer_id", "day")
        .agg(count("*").alias("events"), F.max(time_of_day).alias("last_use"))
    )
    return (
        daily_activity.withColumn("lag", explode(lags))
        .withColumn("day", F.expr("day + lag"))
        .filter(f"day >= -{horizon} AND day < {horizon}")
        .groupBy("customer_id", "lag")
        .agg(
            F.expr("count_if(day >= 0) = 0 AS churned"),
            F.expr("count_if(day < 0) AS active_days"),
            F.expr(f"count_if(day < 0 AND day >= -{horizon // 3}) AS recent_days"),
            F.expr("sum(events) FILTER (WHERE day < 0) AS events"),
            F.expr("-max(day + last_use) FILTER (WHERE day < 0) AS silent_days"),
            F.expr("-min(day) AS known_days"),
            lit(horizon).alias("horizon"),
        )
        .filter("active_days > 0")
        .selectExpr(
            "customer_id",
            "lag",
            "churned",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
