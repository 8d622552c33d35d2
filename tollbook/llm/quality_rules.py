"""Quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

The labelled texts are split into training and holdout sets. The training set yields, for each stratum, a path
of increasingly strict rule sets. These are tested in order on the holdout with an exact binomial bound, stopping
at the first failure. Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction is
applied across strata. The passing rule set with the highest gain is chosen. See Angelopoulos, Bates, Candès,
Jordan and Lei, "Learn then Test", 2021.

With probability ``1 - error``, in all strata simultaneously, the cutoffs reject at most a fraction ``risk`` of
the good texts that pass the fixed base rule, provided the labelled ones are a random sample of those.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
)

from tollbook.llm import binomial, text_statistics
from tollbook.llm.documents import (
    KEY_COLUMNS,
    select_struct_with_key,
    aggregate_quality_labels,
)
from tollbook.llm.steps import stored
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fallback stratum for documents whose own stratum has too few labels.
POOLED_STRATUM = "*"

# Cost ratios along the path: how many bad documents must be rejected to justify rejecting one good one.
_COST_RATIOS = (64, 16, 4)
_HOLDOUT_PERCENT = 70
# Metrics are clipped to this magnitude and rounded to two decimals, which bounds each rule's histogram size.
_MAX_CUTOFF = 100


@dataclass(frozen=True)
class RiskGuarantee:
    """The risk bound for the cutoffs. Strata with fewer than ``min_holdout`` good holdout texts are pooled."""

    strata: Sequence[str] = ("lang",)
    risk: float = 0.02
    error: float = 0.05
    min_holdout: int = 400

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.error < 1):
            raise ValueError("Risk and error must lie between 0 and 1.")

    def stratum(self) -> Column:
        return to_json(struct(*self.strata)).alias("stratum")


@stored
def judge(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return each row's key, stratum, text statistics, ``base_failed``, ``broken_rules`` and ``kept``.

    The base rule rejects texts under ``MIN_WORDS``, including null and empty ones, and mostly repetitive texts.
    It is the only rule applied if there are no labels or no cutoff is shown to be safe. Long texts are not
    truncated, a value equal to a cutoff passes, and null is a valid stratum. Duplicate rows and rows with a
    null id are evaluated normally. Other columns are ignored; empty input gives an empty result.
    """
    measured = scratch.materialize(
        text_statistics.compute_text_stats(docs, guarantee.stratum())
    )
    return apply_cutoffs(measured, choose_cutoffs(measured, labels, guarantee))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return the rows of ``docs`` that ``judge`` marks as ``kept``, unchanged."""
    join_key = struct(*KEY_COLUMNS, "stratum").alias("identity")
    rejected_df = (
        judge(docs, labels, guarantee)
        .filter("NOT kept")
        .select(*KEY_COLUMNS, "stratum")
        .distinct()
        .select(join_key)
    )
    keyed_df = select_struct_with_key(docs, guarantee.stratum()).select(join_key, "row")
    return keyed_df.join(rejected_df, "identity", "anti").select("row.*")


@stored
def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return ``cutoffs`` and their holdout metrics for each stratum with enough labels, and for ``POOLED_STRATUM``.

    ``measured`` has text statistics and a ``stratum``. Duplicate texts count once, as they aren't independent.
    """
    labelled_df = scratch.materialize(
        measured.filter(~_fails_base_rules())
        .join(aggregate_quality_labels(labels), "doc_id")
        .groupBy("stratum", "text_hash", *text_statistics.COUNT_COLUMNS)
        .agg(bool_or("is_good").alias("is_good"))
        .withColumn("in_holdout", pmod("text_hash", lit(100)) < _HOLDOUT_PERCENT)
    )
    holdout_counts_df = (
        labelled_df.filter("in_holdout AND is_good").groupBy("stratum").count()
    )
    large_strata_df, num_strata = scratch.materialize_with_metric(
        holdout_counts_df.filter(col("count") >= guarantee.min_holdout), count("*")
    )
    pooled_df = _pool_small_strata(
        labelled_df, LookupTable.of(large_strata_df)
    ).withColumns({"stratum": col("pool"), "values": _rule_metrics()})

    evaluated_df = _evaluate_cutoff_path(
        pooled_df.filter("in_holdout"),
        _build_cutoff_path(pooled_df.filter("NOT in_holdout")),
        guarantee.risk,
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("step")
    candidate = struct(
        "cutoffs", "holdout_good", "good_rejected", "bad_rejected", "p_value"
    )
    best_df = (
        evaluated_df.withColumn(
            "is_safe",
            F.max("p_value").over(cumulative_window)
            <= guarantee.error / (num_strata + 1),
        )
        .withColumn(
            "gain", col("bad_rejected") - min(_COST_RATIOS) * col("good_rejected")
        )
        .filter("is_safe AND gain > 0")
        .groupBy("stratum")
        .agg(max_by(candidate, struct("gain", -col("step"))).alias("best"))
    )
    return best_df.join(large_strata_df.select("stratum"), "stratum", "full").select(
        "stratum", "best.*"
    )


def apply_cutoffs(measured: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept``. The rows need not be those the cutoffs were fitted on."""
    cutoff_lookup = LookupTable.of(
        cutoffs_df.select(col("stratum").alias("pool"), "cutoffs")
    )
    failed_rules = expr(
        "transform(filter(cutoffs, step -> values[step.rule] > step.cutoff), step -> step.rule)"
    )
    return (
        cutoff_lookup.join(
            _pool_small_strata(measured, LookupTable(cutoffs_df, cutoff_lookup.size)),
            ["pool"],
            "left",
        )
        .withColumns({"values": _rule_metrics(), "base_failed": _fails_base_rules()})
        .withColumn("broken_rules", coalesce(array_distinct(failed_rules), array()))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("pool", "cutoffs", "values")
    )


def _fails_base_rules() -> Column:
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _rule_metrics() -> Column:
    """Return a map from rule name to metric. Higher values suggest lower quality."""
    ratios = text_statistics.ratio_columns()
    rules = ratios | {"short_words": -ratios["word_length"]}
    return create_map(
        *(column for name, value in rules.items() for column in (lit(name), value))
    )


def _pool_small_strata(df: DataFrame, large_strata: LookupTable) -> DataFrame:
    pool_lookup = LookupTable(
        large_strata.rows.select("stratum", col("stratum").alias("pool")),
        2 * large_strata.size,
    )
    return pool_lookup.join(df, ["stratum"], "left").fillna(POOLED_STRATUM, ["pool"])


def _build_cutoff_path(train_df: DataFrame) -> DataFrame:
    """Build each stratum's ``path`` of cutoffs, midway between observed values, by descending cost ratio and gain."""
    binned_value = F.round(
        least(greatest("value", lit(-_MAX_CUTOFF)), lit(_MAX_CUTOFF)), 2
    )
    descending_window = Window.partitionBy("stratum", "rule").orderBy(desc("value"))
    return (
        train_df.select("stratum", "is_good", explode("values").alias("rule", "value"))
        .groupBy("stratum", "rule", binned_value.alias("value"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
        .select(
            "stratum",
            "rule",
            ((col("value") + lead("value").over(descending_window)) / 2).alias(
                "cutoff"
            ),
            *(
                F.sum(name).over(descending_window).alias(name)
                for name in ("good", "bad")
            ),
        )
        .withColumn("rate", explode(lit(list(_COST_RATIOS))))
        .withColumn("gain", expr("bad - rate * good"))
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("stratum", "rule", "rate")
        .agg(F.max(struct("rate", "gain", "rule", "cutoff")).alias("step"))
        .groupBy("stratum")
        .agg(sort_array(collect_list("step"), asc=False).alias("path"))
        .withColumn(
            "path",
            expr(
                "transform(path, step -> struct(step.rule AS rule, step.cutoff AS cutoff))"
            ),
        )
    )


def _evaluate_cutoff_path(
    holdout_df: DataFrame, paths_df: DataFrame, risk: float
) -> DataFrame:
    """Return each path prefix's rejection counts and the p-value for the hypothesis that it exceeds ``risk``."""
    first_failed_step = expr(
        "array_position(transform(path, step -> values[step.rule] > step.cutoff), true)"
    )
    is_rejected = expr("first_broken BETWEEN 1 AND step")
    return (
        LookupTable.computed(paths_df)
        .join(holdout_df, ["stratum"])
        .groupBy("stratum", "path", first_failed_step.alias("first_broken"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
        .withColumn("step", explode(sequence(lit(1), size("path"))))
        .groupBy("stratum", "step", F.slice("path", 1, col("step")).alias("cutoffs"))
        .agg(
            F.sum("good").alias("holdout_good"),
            F.sum(col("good") * is_rejected.cast("int")).alias("good_rejected"),
            F.sum(col("bad") * is_rejected.cast("int")).alias("bad_rejected"),
        )
        .withColumn(
            "p_value",
            binomial.binomial_cdf(col("good_rejected"), col("holdout_good"), risk),
        )
    )
