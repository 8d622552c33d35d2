import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import get_physical_plan, collect_tuples
from tollbook.llm import bpe, jobs
from tollbook.sources.local import create_local_df


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(), st.text(" \n\t\x1c\x85\xa0ae's1!")), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert bpe.encode_block(texts, vocabulary).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{chr(code_point)}'s " for code_point in code_points]
    encoded = bpe.encode_block(texts, vocabulary).to_pylist()
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, encoded, strict=True)
        if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(30)
    }
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(40))) for _ in range(200)]
    assert bpe.encode_block(texts, vocabulary).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_edge_case_rows_round_trip_without_shuffle(
    spark, vocabulary, expected_ids, sample_dir
):
    rows = [*make_edge_case_rows(), (20, "a" * 20_001), (21, "<|endoftext|>")]
    tokenized_df = bpe.tokenize(documents(spark, rows), vocabulary)
    actual = collect_tuples(
        tokenized_df.select(
            "doc_id",
            "token_ids",
            "n_tokens",
            bpe.decode_tokens(col("token_ids"), vocabulary),
        )
    )
    expected = (
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert Counter(map(repr, actual)) == Counter(
        repr((doc_id, ids, len(ids), data)) for doc_id, ids, data in expected
    )
    plan = get_physical_plan(
        bpe.tokenize(jobs.read_table(spark, sample_dir, "documents"), vocabulary)
    )
    assert "Exchange" not in plan and plan.count("encode_batches(") == 1
    assert bpe.tokenize(documents(spark, []), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids_df = create_local_df(
        spark,
        [([],), (None,), ([0, None],), ([-1],), ([10**6],), ([0],)],
        "ids array<int>",
    )
    assert collect_tuples(ids_df.select(bpe.decode_tokens(col("ids"), vocabulary))) == [
        (b"",),
        *[(None,)] * 4,
        (b"!",),
    ]


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_rows, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert set(collect_tuples(jobs.token_round_trip(spark, sample_dir))) == {
        build_expected_row(*row) for row in sample_rows
    }
