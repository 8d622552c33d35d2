"""Jobs that run each operator on a full table in a corpus directory, replacing large output values with digests."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2

from tollbook.llm import (
    bpe,
    decontamination,
    language_model,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from tollbook.llm.steps import stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_SCORE_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte covered by a 200-byte substring that occurs at least twice in the corpus."""
    deduped = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word covered by a 20-word sequence that occurs earlier in the corpus."""
    deduped = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rule and per-language thresholds validated on the labels."""
    evaluated = quality_rules.judge(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    groups = simhash.groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labels, holding out one of five folds."""
    held_out = _in_fold(0, of=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality_classifier.score(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word window with a benchmark item, allowing up to two substitutions."""
    return decontamination.build_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained on the corpus, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, then decode its token ids."""
    return _round_trip_digests(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )


@stored
def _round_trip_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    return bpe.tokenize(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        "n_tokens",
        arrow_udf(_ids_sha256, "string")("token_ids").alias("ids_sha256"),
        sha2(bpe.decode_tokens(col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def _in_fold(fold_index: int, of: int) -> Column:
    """Check whether doc_id hashes to ``fold_index`` among ``of`` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold_index)


def _ids_sha256(lists: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(np.ascontiguousarray(ids, "<u4"))
        for ids in lists.to_numpy(zero_copy_only=False)
    )
    return pa.array([digest.hexdigest() for digest in digests], pa.string())
