import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import LARGE_DATA_CONF, collect_tuples
from tollbook.llm import jobs, simhash, vantage_trees
from tollbook.sources.local import create_local_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def find_near_pairs(values, max_distance):
    values = np.array(sorted(set(values)), np.uint64)
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    ].tolist()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows):
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in hashed_rows]
    components = find_connected_components(values, find_near_pairs(values, 4))
    rows_by_id_desc = sorted(
        (row for row in hashed_rows if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in rows_by_id_desc}
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in hashed_rows
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_points"), [(4, 300), (5, 4000), (0, 4000)]
)
def test_vp_tree_components_match_brute_force_for_chains_and_dense_clusters(
    spark, max_distance, shard_points
):
    rng = random.Random(max_distance)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [rng.getrandbits(64) for _ in range(700)]
    for _ in range(1500):
        values.append(flip_bits(rng.choice(values), rng.choice([3, 4, 4, 5, 6])))
    values += [flip_bits(values[0], 4, bit_width=24) for _ in range(900)]
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    points_df = create_local_df(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(
            vantage_trees.links(points_df, max_distance, shard_points)
        )
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_pairs(values, max_distance)
    )


def test_unsplittable_node_is_searched_in_bounded_tiles(spark):
    # These fingerprints are identical in every bit used by the first tree.
    rng = random.Random(7)
    values = {
        sum(1 << bit for bit in rng.sample([bit for bit in range(62) if bit % 3], 5))
        for _ in range(400)
    }
    schema = "fingerprint bigint, node bigint, mask bigint, slack int"
    points_df = create_local_df(spark, [(value, 0, 1, 1) for value in values], schema)
    shards_df = vantage_trees._assign_leaf_shards(
        vantage_trees._build_tree(points_df, 50), 50
    )
    assert max(Counter(collect_tuples(shards_df, "shard")).values()) < 150
    edges = collect_tuples(vantage_trees.links(points_df, 4, shard_points=50))
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_pairs(values, 4)
    )


def test_edge_case_rows_match_brute_force(spark, configure):
    configure(LARGE_DATA_CONF)
    long_text = prose("long", 900)
    rows = [
        *make_edge_case_rows(),
        (30, long_text),
        (31, f"{long_text} More"),
        (32, long_text.upper()),
        (33, "a b c d e"),
        (34, "A  b\nc"),
    ]
    rows += [(100 + i, "the same") for i in range(30)]
    groups = collect_tuples(
        simhash.groups(documents(spark, rows)), "doc_id", "fingerprint", "component_id"
    )
    actual = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert Counter(actual) == brute_force_duplicate_groups(rows)
    assert (31, f"{fingerprint(f'{long_text} more'):016x}", 30) in actual


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text_a, text_b = prose(1, 900), prose(2, 900)
    docs_df = documents(
        spark,
        [
            (5, text_a),
            *[(3, f"{text_a} x")] * 2,
            (None, text_a),
            (5, text_b),
            (None, None),
            (None, ""),
        ],
    )
    deduped_df = simhash.without_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        (doc_id, text or "")
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    ) == Counter([(3, f"{text_a} x"), (5, text_b), (None, "")])


def test_empty_input_returns_no_rows(spark):
    assert simhash.groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    assert Counter(
        collect_tuples(jobs.near_duplicate_groups(spark, sample_dir))
    ) == brute_force_duplicate_groups(sample_rows)
