import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tollbook.llm import arrays, context_tree, jobs, language_model
from tollbook.storage import scratch

END = b""


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END]


def get_context_token_pairs(text, depth):
    tokens = [END, *tokenize_text(text)]
    return [
        (tuple(tokens[max(0, i - depth) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceModel:
    """Pure-Python reference implementation of the language model."""

    def __init__(self, texts, depth, min_count):
        self.depth = depth
        self.after = defaultdict(Counter)
        self.weight = {}
        for history, token in (
            pair for text in texts for pair in get_context_token_pairs(text, depth)
        ):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.total = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }
        candidates = [
            context
            for context, total in self.total.items()
            if context and total >= min_count
        ]
        for context in sorted(candidates, key=len):
            gain, weight = max(
                (self.gain(context, weight), weight)
                for weight in language_model._WEIGHTS
            )
            if gain > math.log(self.total[()]):
                self.weight[context] = weight

    def gain(self, context, weight):
        def ratio(token):
            return (
                (self.after[context][token] - 1)
                / (self.total[context] - 1)
                / self.chance(context[1:], token, 1)
            )

        return sum(
            count * math.log(1 - weight + weight * ratio(token))
            for token, count in self.after[context].items()
        )

    def chance(self, context, token, left_out=0):
        if not context:
            return (self.after[()][token] - left_out + 1) / (
                self.total[()] - left_out + len(self.after[()]) + 1
            )
        weight = self.weight.get(context, 0)
        context_prob = weight and (self.after[context][token] - left_out) / (
            self.total[context] - left_out
        )
        return weight * context_prob + (1 - weight) * self.chance(
            context[1:], token, left_out
        )

    def score(self, doc_id, text):
        pairs = get_context_token_pairs(text, self.depth)
        n_known = sum(token in self.after[()] for _, token in pairs)
        base_score = sum(math.log10(self.chance((), token)) for _, token in pairs)
        return (
            doc_id,
            len(pairs),
            n_known,
            base_score,
            sum(math.log10(self.chance(*pair)) for pair in pairs),
        )


def generate_patterned_texts(seed, count):
    """Yield random documents in which "a b" is usually followed by "x", and "c b" by "y"."""
    rng = random.Random(seed)
    for doc_id in range(100, 100 + count):
        words = []
        while len(words) < 80:
            likely_next = {("a", "b"): "x", ("c", "b"): "y"}.get(tuple(words[-2:]))
            words.append(
                likely_next
                if likely_next and rng.random() < 0.9
                else rng.choice("abcdef")
            )
        yield doc_id, " ".join(words)


def test_sharded_model_scores_match_reference(spark):
    training = [*generate_patterned_texts(1, 120), *make_edge_case_rows()[:-1]]
    rows = [
        *make_edge_case_rows(),
        *generate_patterned_texts(2, 10),
        (99, "A B x Unseen"),
    ]
    model = language_model.train(documents(spark, training), shard_tokens=900)
    reference = ReferenceModel([text for _, text in training], depth=3, min_count=8)
    assert_same_rows(
        collect_tuples(language_model.score(documents(spark, rows), model)),
        [reference.score(*row) for row in rows],
    )
    assert (
        model.contexts().filter("weight > 0").count()
        == len(reference.weight)
        < model.contexts().count() / 2
    )
    assert reference.weight[b"a", b"b"] > 0.5 and (b"d", b"e") not in reference.weight
    assert sum(
        reference.chance((b"a", b"b"), token)
        for token in [*reference.after[()], b"unknown"]
    ) == pytest.approx(1)


def test_contexts_at_min_count_are_evaluated_in_large_corpus(spark):
    # Synthetic corpus: rare phrases among about 470,000 tokens, with a vocabulary that exceeds the narrow code range.
    phrases = (
        [(1, "one rare pair left")] * 8
        + [(2, "other rare pair right")] * 8
        + [(3, "too rare pair up")] * 7
    )
    singleton_rows = [
        (4, " ".join(f"w{n}" for n in range(start, start + 700)))
        for start in range(0, 70_000, 700)
    ]
    training = [
        *generate_patterned_texts(3, 5000),
        *phrases,
        *singleton_rows,
        (5, " ".join(f"a v{n} few u{n}" for n in range(200))),
    ]
    rows = [
        *generate_patterned_texts(4, 5),
        *set(phrases),
        singleton_rows[0],
        training[-1],
        (6, "one rare pair right"),
    ]
    model = language_model.train(documents(spark, training))
    reference = ReferenceModel([text for _, text in training], depth=3, min_count=8)
    assert model.train_tokens > 400_000 and (b"one",) in reference.weight
    assert_same_rows(
        collect_tuples(language_model.score(documents(spark, rows), model)),
        [reference.score(*row) for row in rows],
    )
    expected = [
        reference.weight.get(context, 0)
        for context, total in reference.total.items()
        if context and total >= 8
    ]
    assert Counter(
        weight for (weight,) in collect_tuples(model.contexts(), "weight")
    ) == Counter(expected)


@pytest.mark.parametrize("depth", [1, 4])
def test_scores_are_independent_of_token_code_width(spark, monkeypatch, depth):
    monkeypatch.setattr(language_model, "NARROW", 4)
    training = [*generate_patterned_texts(1, 120), *make_edge_case_rows()[:-1]]
    rows = [*generate_patterned_texts(2, 10), *make_edge_case_rows()[:-1]]
    model = language_model.train(
        documents(spark, training), max_depth=depth, min_count=2, shard_tokens=900
    )
    reference = ReferenceModel([text for _, text in training], depth, min_count=2)
    assert_same_rows(
        collect_tuples(language_model.score(documents(spark, rows), model)),
        [reference.score(*row) for row in rows],
    )


def test_scoring_materializes_one_batch_at_a_time(spark, monkeypatch):
    docs_df = documents(spark, list(generate_patterned_texts(1, 120)))
    model = language_model.train(docs_df)
    materialize = scratch.materialize
    batch_sizes = []

    def materialize_and_count(df, *args):
        materialized_df = materialize(df, *args)
        if "Exchange" in get_physical_plan(df):
            batch_sizes.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    assert sorted(
        collect_tuples(language_model.score(docs_df, model), "doc_id")
    ) == sorted(collect_tuples(docs_df, "doc_id"))
    assert sum(batch_sizes) == 120 and max(batch_sizes) < 80


def make_high_cardinality_input(num_tokens, shards):
    """Return batches of synthetic texts with mostly unique n-grams, and a matching predictor."""
    word_ids = np.random.default_rng(1).integers(5000, size=(num_tokens // 500, 499))
    texts = [
        b" ".join(b"w%d" % word_id for word_id in row) for row in word_ids.tolist()
    ]
    batches = [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    words, counts = context_tree.tally(
        np.concatenate(
            [block.words for block in context_tree.iter_token_blocks(batches)]
        )
    )
    return batches, language_model.Predictor(
        context_tree.ShardLayout(words, counts, num_tokens, shards), 3, len(words)
    )


def test_chunked_ngram_counting_emits_one_message_per_shard(monkeypatch):
    (batches, predictor), chunk_sizes = (
        make_high_cardinality_input(100_000, shards=50),
        [],
    )

    def tally_spy(*columns):
        chunk_sizes.append(len(columns[0]))
        return context_tree.tally(*columns)

    monkeypatch.setattr(language_model, "tally", tally_spy)
    messages = list(arrays.records(language_model._count_ngrams(batches, predictor)))
    assert sorted(shard for shard, *_ in messages) == list(range(50))
    assert sum(arrays.unpack(payload)[-1].sum() for *_, payload in messages) == 100_000
    assert max(chunk_sizes) < 10_000


def test_shard_training_peak_memory_is_below_int64_ngram_size():
    batches, predictor = make_high_cardinality_input(1_000_000, shards=1)
    chunks = arrays.split_batches_by_size(batches, 2**17)
    messages = [
        message
        for chunk in chunks
        for message in language_model._count_ngrams([chunk], predictor)
    ]
    int64_bytes = sum(
        arrays.unpack(payload).nbytes for *_, payload in arrays.records(messages)
    )
    tracemalloc.start()
    try:
        tree = list(
            arrays.records(
                language_model._train_shards(messages, predictor, min_count=8)
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    totals = [
        arrays.unpack(payload)[1].sum()
        for _, kind, _, payload in tree
        if kind == language_model._WORDS
    ]
    assert sum(totals) == 1_000_000
    assert peak_bytes < 0.6 * int64_bytes


def test_frequent_word_is_known_in_shards_without_its_ngrams(spark):
    training = [(1, "a b c " * 200)]
    rows = [(2, " ".join(f"unseen{n} a b new{n} b c odd{n} c a" for n in range(40)))]
    model = language_model.train(documents(spark, training))
    reference = ReferenceModel([text for _, text in training], depth=3, min_count=8)
    assert_same_rows(
        collect_tuples(language_model.score(documents(spark, rows), model)),
        [reference.score(*row) for row in rows],
    )


def test_train_and_score_handle_empty_input(spark):
    model = language_model.train(documents(spark, []))
    assert collect_tuples(
        language_model.score(documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0)]
    assert language_model.score(documents(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    baseline = ReferenceModel(
        [text for doc_id, text in sample_rows if doc_id not in held_out_ids],
        depth=0,
        min_count=1,
    )
    scored_df = jobs.language_model_scores(spark, sample_dir)
    assert_same_rows(
        collect_tuples(
            scored_df,
            "doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            "held_out",
            "train_tokens",
        ),
        [
            (*baseline.score(*row)[:4], row[0] in held_out_ids, baseline.total[()])
            for row in sample_rows
        ],
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.05
    )
