"""A kernel classifier of text quality, trained on all labelled rows without collecting them to the driver.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the text statistics.
Each partition computes a partial sum of the ridge regression's normal equations, whose size depends only on the
number of features. The sums are kept per fold, so that every training row gets an out-of-fold score; isotonic
regression on those scores calibrates the ridge score to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    log1p,
    posexplode,
    sqrt,
    stddev_pop,
)

from tollbook.llm import text_statistics
from tollbook.llm.documents import aggregate_quality_labels
from tollbook.llm.steps import stored
from tollbook.llm.sums import sum_over_batches
from tollbook.storage import scratch

_NUM_FOLDS = 4
# Bin width and range of the ridge score histogram used for calibration.
_SCORE_BIN_WIDTH = 0.002
_SCORE_RANGE = (-0.5, 1.5)
_MIN_FEATURE_SCALE = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate the Gaussian kernel, with an intercept as the last feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosine_features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(inputs))])


@dataclass(frozen=True)
class Classifier:
    """Ridge ``weights`` and an isotonic calibration curve that maps ``scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def probability(self, statistics: Column) -> Column:
        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(values) @ self.weights, self.scores, self.chances
                )
            )

        return arrow_udf(predict_proba, "double")(statistics)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's key and ``statistics`` feature vector, which is the classifier's only input."""
    log_ratios = (log1p(ratio) for ratio in text_statistics.ratio_columns().values())
    statistics = array(
        log1p("n_words"), log1p("n_lines"), 1 / sqrt(col("n_words") + 1), *log_ratios
    )
    return text_statistics.compute_text_stats(docs).select(
        "doc_id", "text_hash", statistics.alias("statistics")
    )


@stored
def score(
    docs: DataFrame, labels: DataFrame, features: int = 256, ridge: float = 0.1
) -> DataFrame:
    """Train on ``labels`` and return each row's doc_id and ``score``: the probability that its quality is 1.

    Identical texts get identical scores, null text is treated as empty, and long texts are not truncated. Rows
    without an id or label are scored but excluded from training, and training rows are deduplicated. Without
    any labels every score is 0.5. Other columns are ignored; empty input gives an empty result.
    """
    features_df = scratch.materialize(extract_features(docs))
    classifier = train(features_df, labels, features, ridge)
    return features_df.select(
        "doc_id", classifier.probability(col("statistics")).alias("score")
    )


def train(
    features_df: DataFrame, labels: DataFrame, features: int = 256, ridge: float = 0.1
) -> Classifier:
    """Fit a classifier to the labelled rows from ``extract_features``. Duplicate texts go in the same fold."""
    fourier = _sample_fourier_features(features_df, features)
    labelled_df = features_df.distinct().join(
        aggregate_quality_labels(labels), "doc_id"
    )
    train_df = scratch.materialize(
        labelled_df.selectExpr(
            "statistics",
            "int(is_good) AS label",
            f"int(pmod(text_hash, {_NUM_FOLDS})) AS fold",
        )
    )

    equations = sum_over_batches(
        train_df,
        partial(_build_normal_equations, fourier=fourier),
        (_NUM_FOLDS, features + 1, features + 2),
    )
    total = equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - fold_equations, ridge) for fold_equations in equations]
    )
    out_of_fold_df = train_df.mapInArrow(
        partial(_bin_scores, fourier=fourier, weights=out_of_fold_weights),
        "step int, label int",
    )
    histogram = out_of_fold_df.groupBy("step").agg(count("*"), F.sum("label")).collect()
    return Classifier(
        fourier, _solve_ridge(total, ridge), *fit_isotonic_curve(sorted(histogram))
    )


def fit_isotonic_curve(
    histogram: Iterable[tuple[int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over (score bin, rows, positives); return each pool's mean score and positive rate."""
    pools = []
    for score_bin, num_rows, num_positives in histogram:
        pool = np.array(
            [score_bin * _SCORE_BIN_WIDTH * num_rows, num_positives, num_rows], float
        )
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, num_positives, num_rows = np.array(pools or [[0, 1, 2]]).T
    return score_sums / num_rows, num_positives / num_rows


def _sample_fourier_features(
    features_df: DataFrame, num_features: int
) -> FourierFeatures:
    """Sample the feature map, scaling the kernel bandwidth by each statistic's standard deviation in the corpus."""
    values_df = features_df.select(posexplode("statistics"))
    stddevs = [
        stddev
        for _, stddev in sorted(
            values_df.groupBy("pos").agg(stddev_pop("col")).collect()
        )
    ] or [1]
    bandwidths = np.maximum(stddevs, _MIN_FEATURE_SCALE) * np.sqrt(len(stddevs))
    rng = np.random.default_rng(0)
    frequencies = rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None]
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, num_features))


def _build_normal_equations(
    batch: pa.RecordBatch, fourier: FourierFeatures
) -> np.ndarray:
    """Return the batch's contribution to each fold's matrix [Z'Z | Z'y]."""
    design_matrix = fourier(batch["statistics"])
    folds = batch["fold"].to_numpy()
    augmented = np.column_stack([design_matrix, batch["label"].to_numpy()])
    return np.array(
        [
            design_matrix[folds == fold].T @ augmented[folds == fold]
            for fold in range(_NUM_FOLDS)
        ]
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _bin_scores(
    batches: Iterable[pa.RecordBatch], fourier: FourierFeatures, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = (fourier(batch["statistics"]) * weights[batch["fold"].to_numpy()]).sum(
            axis=1
        )
        bins = np.rint(np.clip(scores, *_SCORE_RANGE) / _SCORE_BIN_WIDTH).astype(
            np.int32
        )
        yield pa.record_batch({"step": bins, "label": batch["label"]})
