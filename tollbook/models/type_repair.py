"""Impute missing service types.

Tariffs price each service by plan and duration, so plan, duration and charge are predictive of the service.
The model is a lookup table of patterns over these features, from very specific to very coarse, each mapped to
its most frequent type. A row gets the type of its highest-confidence match. Unlike a classifier with
per-class weights, this needs no fixed list of types, and null is treated as an ordinary value. Numeric
features are bucketed on a log scale, so the table stops growing long before the data does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest

from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


def _log_bucket_sql(expr: str, buckets_per_doubling: int) -> str:
    """Return SQL that buckets the absolute value of ``expr`` on a log2 scale."""
    return f"rint(log2(abs(double({expr}))) * {buckets_per_doubling})"


_PRICE_PER_UNIT = "try_divide(double(charge), duration)"
_PATTERNS = [
    ["rate_plan_id", _log_bucket_sql("charge", 16), "duration <= 1"],
    [
        "rate_plan_id",
        _log_bucket_sql("duration", 1),
        _log_bucket_sql(_PRICE_PER_UNIT, 3),
    ],
    [_log_bucket_sql("duration", 2), _log_bucket_sql("charge", 4)],
    [_log_bucket_sql("duration", 1), _log_bucket_sql("charge", 1)],
    [_log_bucket_sql("duration", 1)],
    [_log_bucket_sql("charge", 2)],
]
# The key of the pattern that every row matches.
_FALLBACK_PATTERN = 0


def _pattern_keys() -> list[str]:
    # Spark's hash skips nulls, so each value is paired with a null indicator.
    return [
        f"xxhash64({', '.join([str(i), *(f'{expr}, isnull({expr})' for expr in exprs)])})"
        for i, exprs in enumerate(_PATTERNS)
    ]


def learn_patterns(train_set: DataFrame) -> DataFrame:
    """Return the most frequent type and its ``confidence`` for each pattern in the labelled rows.

    Confidence is that type's share of the rows, smoothed to penalise patterns with low support.
    """
    return (
        train_set.filter("event_type IS NOT NULL")
        .selectExpr(
            "event_type",
            f"explode(array({_FALLBACK_PATTERN}L, {', '.join(_pattern_keys())})) AS pattern",
        )
        .groupBy("pattern", "event_type")
        .count()
        .groupBy("pattern")
        .agg(
            F.expr("max(count) / (sum(count) + 1) AS confidence"),
            F.expr("max(struct(count, event_type)).event_type AS likely_type"),
        )
    )


def predict_types(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` without using the row's own type. It is null only if ``patterns`` is empty."""
    model = LookupTable.computed(
        patterns.selectExpr("pattern", "struct(confidence, likely_type) AS guess")
    )
    keys = _pattern_keys()
    predictions = df
    for i, key in enumerate(keys):
        matched = model.join(
            predictions.withColumn("pattern", F.expr(key)), ["pattern"], "left"
        )
        predictions = matched.withColumnRenamed("guess", f"guess_{i}")
        if not model.is_small:
            predictions = scratch.materialize(predictions)
    best_match = greatest(*(f"guess_{i}" for i in range(len(keys))))
    fallback = (
        model.rows.filter(col("pattern") == _FALLBACK_PATTERN).select("guess").scalar()
    )
    return predictions.select(
        *df.columns,
        coalesce(best_match, fallback)["likely_type"].alias("predicted_type"),
    )
