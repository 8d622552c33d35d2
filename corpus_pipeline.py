"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes the previous stage's output and the corpus directory, which also contains the ``labels`` and
``benchmark`` tables. All stages pass other columns through, accept nulls in any column and texts of any length, and
return an empty result for empty input. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tollbook.llm import bpe, decontamination, quality_rules, simhash, suffix_dedup
from tollbook.llm.jobs import load_vocabulary, read_table
from tollbook.llm.steps import steps
from tollbook.storage import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return quality_rules.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest doc_id, per group of exact or near duplicates, including identical rows."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring, drop rows that become empty, and recompute ``n_chars``."""
    return suffix_dedup.strip_repeated_text(docs, length=200).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that overlaps the benchmark. Null and empty texts are kept."""
    return decontamination.filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null and empty texts have no tokens."""
    return bpe.tokenize(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with steps(spark) as output_scope:
            docs = scratch.materialize(stage(spark, docs, sf_dir), output_scope)
    return docs
