import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import documents, labels, make_edge_case_rows, prose
from tests.support import collect_tuples
from tollbook.llm import bpe, jobs
from tollbook.sources.local import create_local_df

BENCHMARK_ITEM = prose("item", 20)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels(spark, [(1, 1)]).write.parquet(f"{tmp_path}/labels.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    clean_text = prose(1, 900)
    shared_passage = prose("passage", 60)
    prefix = prose(5, 200)
    suffix = prose(6, 200)
    rows = [
        (1, clean_text),
        (2, "too short"),
        (3, f"{clean_text} x"),
        (4, f"{prose(4, 90)} {BENCHMARK_ITEM}"),
        (7, None),
        (1, clean_text),
    ]
    rows += [(5, f"{prefix}:{shared_passage}"), (6, f"{shared_passage};{suffix}")]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, corpus_dir)
    decoded = bpe.decode_tokens(col("token_ids"), jobs.load_vocabulary()).cast("string")
    expected = [(1, clean_text), (5, f"{prefix}:"), (6, f";{suffix}")]
    assert sorted(
        collect_tuples(result_df.select("doc_id", "text", decoded, "n_chars", "spans"))
    ) == [(doc_id, text, text, len(text), "spans") for doc_id, text in expected]


@pytest.mark.parametrize(
    ("stage", "rows_kept"),
    list(zip(corpus_pipeline.STAGES, [8, 12, 12, 16, 16], strict=True)),
)
def test_each_stage_handles_edge_cases_and_empty_input_in_isolation(
    spark, corpus_dir, stage, rows_kept
):
    docs = documents(spark, make_edge_case_rows())
    result_df = stage[1](spark, docs, corpus_dir)
    assert (
        result_df.columns[: len(docs.columns)] == docs.columns
        and len(collect_tuples(result_df)) == rows_kept
    )
    assert stage[1](spark, documents(spark, []), corpus_dir).isEmpty()
