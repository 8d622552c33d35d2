import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_overlapping_texts,
    prose,
)
from tests.support import LARGE_DATA_CONF, get_physical_plan, collect_tuples
from tollbook.llm import binomial, jobs, quality_rules, text_statistics
from tollbook.llm.quality_rules import POOLED_STRATUM, RiskGuarantee
from tollbook.sources.local import create_local_df

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_metrics_and_labels(spark, symbols_by_stratum):
    """Return metrics and labels DataFrames for 100-word texts that differ only in symbol count."""
    cases = [
        (stratum, *case)
        for stratum, cases in symbols_by_stratum.items()
        for case in cases
    ]
    rows = [
        (n, n * 37, stratum, 100, 500, 5, 0, 0, symbols, 5, 10)
        for n, (stratum, symbols, _) in enumerate(cases)
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in text_statistics.COUNT_COLUMNS)
    metrics_df = create_local_df(
        spark, rows, f"doc_id bigint, text_hash bigint, stratum string, {counts_ddl}"
    )
    return metrics_df, labels(
        spark, [(n, quality) for n, (*_, quality) in enumerate(cases)]
    )


def test_base_metrics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    passage = prose("half", 15)
    boundary_rows = [
        (20, prose(20, 49)),
        (21, prose(21, 50)),
        (22, f"{passage} {prose(22, 30)} {passage}"),
    ]
    rows = [*make_edge_case_rows(), *generate_overlapping_texts(3), *boundary_rows]
    result_df = quality_rules.judge(
        documents(spark, rows), labels(spark, [(None, 0), (5, None)])
    )
    assert Counter(collect_tuples(result_df, *BASE_COLUMNS)) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()
    assert collect_tuples(
        result_df.filter("doc_id = 22 AND n_words = 60"), "n_repeat_words", "kept"
    ) == [(30, True)]


@pytest.mark.parametrize(
    ("hits", "trials"),
    [(0, 0), (0, 149), (3, 18), (20, 21), (5, 700), (60, 3000), (900, 900)],
)
def test_binomial_cdf_matches_exact_value(spark, hits, trials):
    expected = sum(
        Fraction(math.comb(trials, k) * 49 ** (trials - k), 50**trials)
        for k in range(hits + 1)
    )
    actual = (
        spark.range(1)
        .select(binomial.binomial_cdf(lit(hits), lit(trials), 0.02))
        .first()[0]
    )
    assert actual == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_are_per_stratum_and_small_strata_are_pooled(spark, configure):
    configure(LARGE_DATA_CONF)
    metrics_df, labels_df = make_metrics_and_labels(
        spark,
        {
            "prose": [(2, 1)] * 800 + [(30, 0)] * 100,
            "code": [(40, 1)] * 800 + [(200, 0)] * 100,
            "alike": [(10, 1)] * 800 + [(10, 0)] * 100,
            "rare": [(5, 1)] * 200 + [(90, 0)] * 100,
            "rarer": [(5, 1)] * 200,
        },
    )
    cutoffs_df = quality_rules.choose_cutoffs(metrics_df, labels_df)
    actual = {
        row.stratum: [(rule, round(value, 3)) for rule, value in row.cutoffs or []]
        for row in cutoffs_df.collect()
    }
    rule = "symbols_per_word"
    assert actual == {
        "prose": [(rule, 0.16)],
        "code": [(rule, 1.2)],
        "alike": [],
        POOLED_STRATUM: [(rule, 0.475)],
    }
    rejected_df = quality_rules.apply_cutoffs(metrics_df, cutoffs_df).filter("NOT kept")
    expected_rejections = {("prose", 30): 100, ("code", 200): 100, ("rare", 90): 100}
    assert (
        Counter(collect_tuples(rejected_df, "stratum", "n_symbols"))
        == expected_rejections
    )


def test_multiple_testing_correction_drops_cutoff_accepted_for_single_stratum(spark):
    cases = [(2, 1)] * 300 + [(30, 0)] * 100
    guarantee = RiskGuarantee(min_holdout=100)
    single = quality_rules.choose_cutoffs(
        *make_metrics_and_labels(spark, {"a": cases}), guarantee
    ).first()
    assert (single.holdout_good, single.good_rejected, single.p_value) == (
        210,
        0,
        pytest.approx(0.98**210),
    )
    multi_stratum_df = quality_rules.choose_cutoffs(
        *make_metrics_and_labels(spark, dict.fromkeys("abc", cases)), guarantee
    )
    assert multi_stratum_df.filter("cutoffs IS NOT NULL").isEmpty()


@pytest.mark.parametrize("risk", [0.01, 0.2])
def test_false_rejection_rate_stays_within_risk_when_classes_overlap(spark, risk):
    rng = random.Random(risk)
    positives = [(round(rng.gauss(100, 20)), 1) for _ in range(6000)]
    metrics_df, labels_df = make_metrics_and_labels(
        spark,
        {"all": positives + [(round(rng.gauss(140, 20)), 0) for _ in range(6000)]},
    )
    result = quality_rules.choose_cutoffs(
        metrics_df, labels_df, RiskGuarantee(risk=risk)
    ).first()
    cutoff = min(step.cutoff for step in result.cutoffs)
    true_risk = math.erfc((100 * cutoff - 100) / 20 / math.sqrt(2)) / 2
    assert risk / 50 < true_risk <= risk


def test_sample_corpus_error_rates_are_within_bounds(
    spark, sample_dir, sample_rows, sample_labels
):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert set(collect_tuples(result_df, *BASE_COLUMNS)) == {
        compute_base_metrics(*row) for row in sample_rows
    }
    confusion = Counter(
        (sample_labels.get(row.doc_id), row.kept)
        for row in result_df.filter("NOT base_failed").collect()
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_empty_input_returns_no_rows_and_text_stats_use_no_python_udfs(spark):
    assert quality_rules.filter_by_quality(
        documents(spark, []), labels(spark, [])
    ).isEmpty()
    assert "Python" not in get_physical_plan(
        text_statistics.compute_text_stats(documents(spark, make_edge_case_rows()))
    )
