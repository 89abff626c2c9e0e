import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import row_multiset
from weirline.llm import queries
from weirline.llm.__main__ import main
from weirline.llm.corpus import store
from weirline.llm.packing import assemble_sequences


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 30, vocabulary=5000)
    clean = [(i, generate_text(i, 150)) for i in range(12)] + [
        (None, generate_text(12, 150))
    ]
    original = (20, generate_text(20, 2000))
    first_occurrence = (21, f"{generate_text(21, 100)}\n{passage}")
    duplicates = [(22, f"{original[1]} more"), clean[3], clean[-1]]
    later_occurrence = (23, f"{passage}\n{generate_text(23, 100)}")
    passage_only = (24, passage)
    contaminated = (25, f"{generate_text(25, 100)} {benchmark_text}")
    low_quality = [
        (26, generate_text(26, 150).upper()),
        *enumerate(EDGE_CASE_TEXTS, 30),
    ]
    unchanged = [*clean, original, first_occurrence]
    trimmed = (23, generate_text(23, 100))
    expected_by_stage = [
        [*unchanged, *duplicates, later_occurrence, passage_only, contaminated],
        [*unchanged, later_occurrence, passage_only, contaminated],
        [*unchanged, trimmed, contaminated],
        [*unchanged, trimmed],
    ]

    corpus_dir = write_corpus(tmp_path, benchmark=[(0, benchmark_text), (1, None)])
    docs_df = create_documents_df(
        spark, [(*row, "xa") for row in expected_by_stage[0] + low_quality]
    )
    docs_df = docs_df.selectExpr("*", "bigint(len(text)) AS n_chars")
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        assert row_multiset(docs_df, "doc_id", "text", "n_chars") == row_multiset(
            (*row, len(row[1])) for row in expected
        )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert row_multiset(chunks_df.filter("start = 0"), "doc_id") == row_multiset(
        row[:1] for row in expected_by_stage[-1]
    )
    sequences = assemble_sequences(chunks_df).collect()
    assert sum(row.n_tokens for row in sequences) == sum(
        row.length for row in chunks_df.collect()
    )


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.dtypes[0] == ("doc_id", "bigint")
    assert result_df.collect() == []


def test_models_return_defaults_without_training_data(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "some words")])
    assert row_multiset(
        queries.quality_scores(spark, corpus_dir), "score", "predicted"
    ) == row_multiset([(0.5, 0)])
    assert row_multiset(
        queries.language_predictions(spark, corpus_dir), "lang_pred", "score"
    ) == row_multiset([("und", 0.0)])


def test_cli_writes_query_result(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "Released under the MIT License.")]
    )
    main(
        ["license_findings", "--tables", corpus_dir, "--output", f"{corpus_dir}/found"]
    )
    assert row_multiset(
        spark.read.parquet(f"{corpus_dir}/found"), "doc_id", "labels"
    ) == row_multiset([(1, "mit")])
