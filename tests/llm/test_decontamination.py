import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import LARGE_DATA_CONF, get_physical_plan, collect_tuples
from tollbook.llm import decontamination, jobs
from tollbook.operators.skew import LookupTable
from tollbook.sources.local import create_local_df
from tollbook.storage import scratch


def benchmark(spark, items):
    return create_local_df(
        spark,
        [(*item, "extra") for item in items],
        "item_id bigint, text string, words string",
    )


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlap_count(text, items):
    words = extract_words(text)
    covered_positions = set()
    for item in (extract_words(text) for _, text in items):
        for window in (
            item[start : start + 13]
            for start in range(max(1, len(item) - 12))
            if len(item) >= 8
        ):
            max_mismatches = 2 if len(window) == 13 else 1
            for start in range(len(words) - len(window) + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(window, words[start : start + 13], strict=False)
                    )
                    <= max_mismatches
                ):
                    covered_positions.update(range(start, start + len(window)))
    return len(covered_positions)


def test_matches_with_two_substitutions_but_not_three(spark):
    item = prose("item", 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, " ".join("x" if i in positions else word for i, word in enumerate(item)))
        for n, positions in enumerate(substitutions)
    ]
    report_df = decontamination.build_report(
        documents(spark, rows), benchmark(spark, [(7, " ".join(item))])
    )
    expected = [
        (n, len(positions) == 2, [7] * (len(positions) == 2))
        for n, positions in enumerate(substitutions)
    ]
    assert (
        sorted(collect_tuples(report_df, "doc_id", "contaminated", "item_ids"))
        == expected
    )


def test_short_items_match_with_one_substitution_but_not_two(spark):
    # The benchmark items and their modified copies are synthetic.
    items = [(length, prose(f"short {length}", length)) for length in range(8, 13)]
    rows = []
    expected = []
    for length, item in items:
        for positions in (
            *combinations(range(length), 1),
            *combinations(range(length), 2),
        ):
            expected.append((len(rows), [length] * (len(positions) == 1)))
            rows.append(
                (
                    len(rows),
                    " ".join(
                        "x" if i in positions else word
                        for i, word in enumerate(item.split())
                    ),
                )
            )
    docs = documents(spark, rows)
    items = benchmark(spark, items)
    assert (
        sorted(
            collect_tuples(
                decontamination.build_report(docs, items), "doc_id", "item_ids"
            )
        )
        == expected
    )
    clean_ids = [(doc_id,) for doc_id, item_ids in expected if not item_ids]
    assert (
        sorted(
            collect_tuples(decontamination.filter_uncontaminated(docs, items), "doc_id")
        )
        == clean_ids
    )


def test_edited_passages_match_brute_force_without_broadcast(spark, configure):
    configure(LARGE_DATA_CONF)
    rng = random.Random(6)
    items = [
        (n, prose(f"item {n}", length, 5))
        for n, length in enumerate([5, 8, 12, 13, 30, 45])
    ] + [(9, None)]
    rows = []
    for doc_id in range(60):
        passage = rng.choice(items[:-1])[1].split()[rng.choice([0, 0, 3]) :]
        edited_words = (
            rng.choice([word, word, word.upper(), f"{word},", f"\n{word}", "other"])
            for word in passage
        )
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, rng.choice([0, 20]), 5)} {' '.join(edited_words)} {prose(-doc_id, 9, 5)}",
            )
        )
    report_df = decontamination.build_report(
        documents(spark, rows), benchmark(spark, items)
    )
    expected = {doc_id: brute_force_overlap_count(text, items) for doc_id, text in rows}
    assert dict(collect_tuples(report_df, "doc_id", "n_overlap_words")) == expected


def test_reports_every_item_with_matching_window(spark):
    full_text = prose("whole", 30)
    excerpt = " ".join(full_text.split()[5:18])
    items = benchmark(
        spark,
        [(1, full_text), (2, full_text), (3, excerpt), (4, prose("unrelated", 20))],
    )
    docs = documents(
        spark,
        [
            (10, full_text),
            (11, excerpt),
            (12, " ".join(full_text.split()[15:])),
            (13, prose(13, 40)),
        ],
    )
    actual = sorted(
        collect_tuples(
            decontamination.build_report(docs, items),
            "doc_id",
            "item_ids",
            "n_overlap_words",
        )
    )
    assert actual == [
        (10, [1, 2, 3], 30),
        (11, [1, 2, 3], 13),
        (12, [1, 2], 15),
        (13, [], 0),
    ]
    excerpt_overlaps_df = decontamination.overlaps(docs, items).filter("doc_id = 11")
    assert sorted(collect_tuples(excerpt_overlaps_df, "item_id", "start", "end")) == [
        (1, 0, 13),
        (2, 0, 13),
        (3, 0, 13),
    ]


def test_reports_every_edge_case_row_and_preserves_clean_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    items = benchmark(
        spark,
        [
            (1, prose("shared", 20)),
            (1, prose("shared", 20)),
            (None, prose(80, 15)),
            (3, ""),
        ],
    )
    report_df = decontamination.build_report(docs, items)
    assert report_df.count() == len(make_edge_case_rows())
    item_ids_by_doc = dict(
        collect_tuples(report_df.filter("contaminated"), "doc_id", "item_ids")
    )
    assert item_ids_by_doc == {5: [1], 6: [1], None: [1], -(2**63): [1], 8: []}
    clean_rows = [
        row
        for row in collect_tuples(docs)
        if prose("shared", 20) not in (row[1] or "") and row[1] != prose(80, 75)
    ]
    assert Counter(
        collect_tuples(decontamination.filter_uncontaminated(docs, items))
    ) == Counter(clean_rows)


def test_small_benchmark_avoids_shuffle_and_matches_shuffle_join(spark):
    docs = scratch.materialize(documents(spark, make_edge_case_rows()))
    seeds = decontamination.SpacedSeeds()
    windows_df = decontamination._build_benchmark_windows(
        benchmark(spark, [(1, prose("shared", 20))]), seeds
    )
    seed_lookup = LookupTable.computed(
        decontamination._explode_seeds(windows_df, seeds).select("seed").distinct()
    )
    broadcast_df = decontamination._extract_hit_contexts(docs, seed_lookup, seeds)
    shuffled_df = decontamination._extract_hit_contexts(
        docs, LookupTable(seed_lookup.rows, 2**40), seeds
    )
    hits = Counter(map(str, broadcast_df.collect()))
    assert hits and hits == Counter(map(str, shuffled_df.collect()))

    plan = get_physical_plan(broadcast_df)
    assert "hashpartitioning" not in plan
    assert regex.search(
        r"\*\((\d+)\) Project \[[^\n]*slice\(words.*\*\(\1\) Generate posexplode",
        plan,
        regex.DOTALL,
    )


def test_empty_tables(spark):
    assert decontamination.build_report(
        documents(spark, []), benchmark(spark, [(1, prose(1, 20))])
    ).isEmpty()
    assert (
        decontamination.filter_uncontaminated(
            documents(spark, [(1, prose(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        decontamination.SpacedSeeds(masks=("11111",))


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_rows
):
    items = [
        " ".join(extract_words(text))
        for (text,) in collect_tuples(
            jobs.read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = {doc_id: " ".join(extract_words(text)) for doc_id, text in sample_rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        brute_force_overlap_count(texts[doc_id], enumerate(items))
        for doc_id in flagged_ids - exact_match_ids
    )
