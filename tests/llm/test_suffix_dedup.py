import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_overlapping_texts,
    prose,
)
from tests.support import LARGE_DATA_CONF, collect_tuples
from tollbook.llm import jobs, suffix_dedup
from tollbook.llm.difference_cover import build_suffix_array


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removed, span_end = [], 0
        for i in range(len(text)):
            span_end = (
                i + length if substring_counts[text[i : i + length]] > 1 else span_end
            )
            removed.append(i < span_end)
        deduped_text = bytes(
            byte
            for byte, is_removed in zip(text, removed, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), sum(removed), sum(
            is_removed for is_removed, _ in groupby(removed)
        ), deduped_text


def run_dedup(spark, rows, length):
    deduped_df = suffix_dedup.remove_repeats(documents(spark, rows), length)
    return Counter(
        collect_tuples(
            deduped_df.selectExpr(
                "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
            )
        )
    )


@settings(max_examples=400, deadline=None)
@given(
    st.one_of(
        st.binary(max_size=80),
        st.lists(st.sampled_from(b"\0a"), max_size=200).map(bytes),
    )
)
def test_suffix_array_matches_naive_sort(data):
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_suffix_array_handles_shard_too_long_for_packed_keys():
    data = np.random.default_rng(1).integers(97, 101, 300_000, np.uint8)
    text = data.tobytes()
    assert build_suffix_array(data).tolist() == sorted(
        range(len(text)), key=lambda i: text[i : i + 64]
    )


def test_edge_case_rows_match_brute_force(spark):
    assert run_dedup(spark, make_edge_case_rows(), 200) == Counter(
        brute_force_dedup(make_edge_case_rows(), 200)
    )


@pytest.mark.parametrize("length", [2, 37])
def test_overlapping_repeats_match_brute_force(spark, length):
    assert run_dedup(spark, generate_overlapping_texts(length), length) == Counter(
        brute_force_dedup(generate_overlapping_texts(length), length)
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    a, b, c = (prose(seed, 60).replace("é", "e") for seed in "abc")
    rows = [
        (1, f"1{a[:199]}1"),
        (2, f"2{a[:199]}2"),
        (3, f"3{b[:200]}3"),
        (4, f"4{b[:200]}4"),
    ]
    rows += [
        (5, c[:150]),
        (6, c[150:300]),
        (7, c[:300]),
        (8, "x" * 200),
        (9, "y" * 201),
    ]
    assert {row[0]: row[2] for row in run_dedup(spark, rows, 200) if row[2]} == {
        3: 200,
        4: 200,
        9: 201,
    }


def test_splitting_skewed_anchors_preserves_spans(spark, configure):
    docs_df = documents(
        spark, generate_overlapping_texts("crowd") + [(2000, "ab" * 900)]
    )
    expected = suffix_dedup.repeated_spans(docs_df, 50).collect()
    configure(LARGE_DATA_CONF)
    assert expected and sorted(
        suffix_dedup.repeated_spans(docs_df, 50, crowded_bytes=150).collect()
    ) == sorted(expected)


def test_dedup_preserves_valid_utf8_and_drops_emptied_rows(spark):
    shared = prose("shared", 50)
    docs_df = documents(
        spark,
        [
            (1, f"a{shared}é!"),
            (2, f"b{shared}è?"),
            (3, shared),
            (4, None),
            (5, ""),
            (6, "own"),
        ],
    )
    deduped_df = suffix_dedup.strip_repeated_text(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert dict(collect_tuples(deduped_df, "doc_id", "text")) == {
        1: "a!",
        2: "b?",
        4: None,
        5: "",
        6: "own",
    }


def test_empty_input_returns_no_rows(spark):
    assert not run_dedup(spark, [], 200)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    expected = {
        (*counts, hashlib.sha256(text).hexdigest())
        for *counts, text in brute_force_dedup(sample_rows, 200)
    }
    assert set(collect_tuples(jobs.suffix_array_dedup(spark, sample_dir))) == expected
