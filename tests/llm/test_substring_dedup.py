import hashlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_overlapping_texts,
    prose,
)
from tests.support import LARGE_DATA_CONF, collect_tuples
from tollbook.llm import jobs, substring_dedup, winnowing


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        words, removed = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            if (passage := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(passage)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), deduped_text.decode()
    return Counter(results[row] for row in rows)


def run_dedup(spark, rows, *args):
    deduped_df = substring_dedup.remove_repeats(documents(spark, rows), *args)
    return Counter(collect_tuples(deduped_df, "doc_id", "n_words", "n_removed", "kept"))


def test_edge_case_rows_match_brute_force(spark):
    assert run_dedup(spark, make_edge_case_rows()) == brute_force_dedup(
        make_edge_case_rows(), 20
    )


@pytest.mark.parametrize(("window", "seed_words"), [(20, 8), (6, 1)])
def test_overlapping_repeats_match_brute_force(spark, configure, window, seed_words):
    configure(LARGE_DATA_CONF)
    rows = generate_overlapping_texts(window, vocabulary=4)
    assert run_dedup(spark, rows, window, seed_words) == brute_force_dedup(rows, window)


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    original_gram_hashes = winnowing._gram_hashes

    def hash_with_initial_collisions(codes, gram, seed):
        return original_gram_hashes(codes, gram, seed) >> (61 if seed < 2 else 0)

    monkeypatch.setattr(winnowing, "_gram_hashes", hash_with_initial_collisions)
    assert run_dedup(
        spark, generate_overlapping_texts("collide"), 10, 4
    ) == brute_force_dedup(generate_overlapping_texts("collide"), 10)


def test_copied_passage_yields_single_maximal_repeat(spark):
    passage = prose("passage", 150)
    rows = [
        (1, f"a b c {passage} d"),
        (2, f"e {passage} f g"),
        (3, " ".join(passage.split()[:19])),
    ]
    repeats_df = substring_dedup.maximal_repeats(documents(spark, rows))
    assert collect_tuples(
        repeats_df, "doc_id", "start", "end", "source_id", "source_start"
    ) == [(2, 1, 151, 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert not run_dedup(spark, [])


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    expected = {
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_dedup(sample_rows, 20)
    }
    assert (
        set(collect_tuples(jobs.repeated_passage_dedup(spark, sample_dir))) == expected
    )
