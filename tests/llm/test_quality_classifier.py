import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, labels, make_edge_case_rows
from tests.support import collect_tuples
from tollbook.llm import jobs, quality_classifier
from tollbook.sources.local import create_local_df


def test_distributed_fit_matches_ridge_solution_and_learns_nonlinear_boundary(spark):
    points = np.random.default_rng(3).normal(size=(1200, 2))
    targets = (np.hypot(*points.T) < 1.1).astype(int)
    rows = [(n, n, point) for n, point in enumerate(points.tolist())]
    stats_df = create_local_df(
        spark, rows, "doc_id bigint, text_hash bigint, statistics array<double>"
    ).repartition(5)
    classifier = quality_classifier.train(
        stats_df, labels(spark, enumerate(targets[:900].tolist())), 64, ridge=0.5
    )

    features = classifier.features(pa.array(points.tolist()))
    expected = np.linalg.solve(
        features[:900].T @ features[:900] + 0.5 * np.eye(65),
        features[:900].T @ targets[:900],
    )
    assert classifier.weights == pytest.approx(expected, abs=1e-8)
    probabilities = np.interp(
        features[900:] @ classifier.weights, classifier.scores, classifier.chances
    )
    assert np.mean((probabilities > 0.5) == targets[900:]) > 0.95
    assert probabilities.mean() == pytest.approx(targets[900:].mean(), abs=0.03)


def test_isotonic_fit_pools_adjacent_violators():
    scores, probabilities = quality_classifier.fit_isotonic_curve(
        [(0, 10, 1), (100, 10, 8), (200, 30, 12), (500, 5, 5)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        pytest.approx([0, 0.35, 1]),
        [0.1, 0.5, 1],
    )


def test_edge_case_rows_get_scores_that_depend_only_on_text(spark):
    labels_df = labels(
        spark,
        [
            (5, 1),
            (6, 1),
            (7, 1),
            (7, 0),
            (8, 1),
            (10, 0),
            (11, 0),
            (4, 0),
            (None, 1),
            (12, None),
        ],
    )
    scored = collect_tuples(
        quality_classifier.score(documents(spark, make_edge_case_rows()), labels_df)
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[1] == pytest.approx(dict(scored)[2])


def test_score_handles_empty_labels_and_empty_input(spark):
    assert collect_tuples(
        quality_classifier.score(documents(spark, [(1, "a")]), labels(spark, []))
    ) == [(1, 0.5)]
    assert quality_classifier.score(
        documents(spark, []), labels(spark, [(1, 1)])
    ).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_labels):
    scored = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    eval_rows = [row for row in scored if row.held_out and row.doc_id in sample_labels]
    is_correct = [row.predicted == sample_labels[row.doc_id] for row in eval_rows]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
