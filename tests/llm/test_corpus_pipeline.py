"""Tests for the corpus pipeline, from raw documents to token IDs."""

import pytest

import corpus_pipeline
from farehouse.scratch import stored_copy
from tests.llm.texts import (
    make_quality_training_data,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_TEXT = generate_text(500, 15)
ROWS = [
    (1, generate_text(501), "en"),
    (1, generate_text(501), "en"),
    (2, generate_text(501) + " again", None),
    (3, f"{generate_text(502)} {BENCHMARK_TEXT}", "en"),
    (4, generate_text(503).replace(" ", "### "), "en"),
    (5, "too short", "en"),
    (6, "", None),
    (7, None, None),
    (8, generate_text(504, 40_000, vocabulary=3000), None),
    (None, generate_text(505), "en"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs, labels = make_quality_training_data(spark)
    items = make_dataframe(
        spark,
        "item_id bigint, text string",
        [(1, BENCHMARK_TEXT), (2, generate_text(1, 61))],
    )
    for name, df in {"documents": docs, "labels": labels, "benchmark": items}.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, folder):
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, ROWS),
        "kept",
        "score",
        "component_id",
        "ids",
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored_copy(stage(spark, docs, folder))
        ids_by_stage[name] = sorted(
            doc_id or 0 for (doc_id,) in docs.select("doc_id").collect()
        )
    assert ids_by_stage == {
        "quality_rules": [0, 1, 1, 2, 3, 8],
        "quality_classifier": [0, 1, 1, 2, 3, 8],
        "near_duplicates": [0, 1, 3, 8],
        "decontamination": [0, 1, 8],
        "encoding": [0, 1, 8],
    }
    assert (
        docs.filter("round_trip AND n_tokens = size(ids) AND n_tokens > 0").count() == 3
    )


def test_classifier_stage_alone_drops_low_quality_documents(spark, folder):
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, make_dataframe(spark, DOCUMENT_SCHEMA, ROWS[3:5]), folder
    )
    assert [row.doc_id for row in filtered_df.collect()] == [3]


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, stored_copy(make_dataframe(spark, DOCUMENT_SCHEMA, [])), folder
        ).isEmpty()


def test_run_encodes_only_high_quality_uncontaminated_documents(spark, folder):
    doc_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert doc_ids == {doc_id for doc_id in range(120) if doc_id % 3} - {1}
