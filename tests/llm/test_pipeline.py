"""Test the corpus pipeline from documents to tokens. The credential in this module is fake test data."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from headroom.llm.queries import BYTE_TOKENIZER
from headroom.llm.vocabulary import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

QUESTION = generate_text("question", 25)
ESSAY = generate_text("essay", 3000, "de")
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate(["en", "de", "fr"] * 5)
]
DOC_WITH_SECRET = (
    30,
    f'{generate_text(30)} token = "made-up-value" {generate_text(31)}',
    "en",
)


def dataset(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    duplicates = [
        (20, ESSAY, None),
        (21, ESSAY, "de"),
        (22, f"{ESSAY} ende", "de"),
        CLEAN_DOCS[0],
    ]
    rejected_rows = [
        (23, f"{generate_text(23)} {QUESTION.upper()}", "en"),
        (24, None, "en"),
        (25, "", None),
        (26, "404 !", "en"),
    ]
    rows = corpus_pipeline.run(
        spark,
        dataset(
            spark, tmp_path, [*CLEAN_DOCS, *duplicates, *rejected_rows, DOC_WITH_SECRET]
        ),
    ).collect()
    expected = [
        *CLEAN_DOCS,
        (20, ESSAY),
        (30, DOC_WITH_SECRET[1].replace("made-up-value", "[SECRET]")),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert sorted((row.doc_id, tokenizer.decode(row.ids)) for row in rows) == [
        row[:2] for row in expected
    ]
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    docs = documents(spark, [*CLEAN_DOCS, *EDGE_CASE_ROWS, DOC_WITH_SECRET])
    result_df = stage(spark, docs, dataset(spark, tmp_path, []))
    rows = result_df.collect()
    assert {row.doc_id for row in rows} >= {*range(len(CLEAN_DOCS)), 30, 903}
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs.dtypes
        assert all(
            set(row[5:]) == {"extra"} and (row.n_chars or 0) == len(row.text or "")
            for row in rows
        )


def test_language_filter_keeps_documents_with_words_when_corpus_is_unlabelled(spark):
    docs = documents(spark, [(1, "some words"), (2, "404"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(spark, tmp_path, [])).count() == 0
