"""Tests for boosted trees, the quality rules and the quality classifier."""

import zlib

import numpy as np
import pytest

from farehouse.llm import duckdb_sql, queries
from farehouse.llm.boosting import BoostingConfig
from farehouse.llm.labels import labelled_sample
from farehouse.llm.quality_classifier import QualityClassifier
from farehouse.llm.quality_rules import QualityRules
from farehouse.sources.datasets import read_dataset
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_quality_training_data,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_vectorized_forest_matches_tree_traversal_and_learns_feature_interaction():
    features = np.random.default_rng(0).random((1500, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    forest = BoostingConfig(trees=20, depth=3, bins=64).fit(
        features[:1000], labels[:1000]
    )

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = forest.left[node] if goes_left else forest.right[node]
        return forest.value[node]

    leaf_sums = np.array(
        [
            sum(get_leaf_value(root, row) for root in forest.roots)
            for row in features[1000:]
        ]
    )
    probs = forest.probabilities(features[1000:])
    assert probs == pytest.approx(1 / (1 + np.exp(-forest.prior - leaf_sums)))
    assert ((probs > 0.5) == labels[1000:]).mean() > 0.96


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((800, 3))
    labels = (
        np.sin(9 * features[:, 0]) - np.sin(9 * features[:, 1]) > features[:, 2]
    ).astype(int)

    def compute_prediction_deltas(constraints, feature_index):
        forest = BoostingConfig(trees=15, depth=4, bins=None).fit(
            features, labels, constraints
        )
        grid = np.repeat(rng.random((40, 3)), 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-1, 2, 50), 40)
        return np.diff(forest.probabilities(grid).reshape(40, 50))

    assert compute_prediction_deltas([0, 0, 0], 0).min() < -0.05
    assert compute_prediction_deltas([1, -1, 0], 0).min() >= -1e-12
    assert compute_prediction_deltas([1, -1, 0], 1).max() <= 1e-12


def test_sample_is_bounded_deterministic_and_skips_invalid_or_conflicting_labels(spark):
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(n % 300, f"text {n % 300}") for n in range(600)] + [(None, "")],
    )
    label_rows = [(n, n % 2) for n in range(3, 300)] * 2 + [
        (0, None),
        (1, 0),
        (1, 1),
        (2, 7),
        (None, 1),
    ]
    labels = make_dataframe(spark, LABEL_SCHEMA, label_rows)
    assert labelled_sample(docs, labels, "quality", 1000).count() == 297
    sample = labelled_sample(docs, labels, "quality", 20).collect()
    assert len(sample) == 20
    resampled = labelled_sample(
        docs.repartition(5), labels.repartition(2), "quality", 20
    )
    assert_same_rows(resampled, sample)


def test_rules_reject_by_threshold_and_tree_score(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    cases = {
        generate_text(3, 49): (True, False),
        generate_text(3, 50): (False, True),
        generate_text(4, 300_000): (False, True),
        generate_text(5).replace(" ", "### "): (False, False),
        half_repeated.rpartition(" ")[0]: (True, False),
        half_repeated: (False, True),
        **dict.fromkeys(EDGE_CASE_TEXTS, (True, False)),
    }
    rules = QualityRules.fit(*make_quality_training_data(spark))
    result = rules.judge(
        add_conflicting_columns(documents(spark, cases), "kept", "N_WORDS")
    )
    expected = [(doc_id, *flags) for doc_id, flags in enumerate(cases.values())]
    assert_same_rows(result.select("doc_id", "base_failed", "kept"), expected)
    assert result.filter("text IS NULL").select("n_words", "word_chars").first() == (
        0,
        0,
    )
    assert rules.judge(documents(spark, [])).isEmpty()


def test_classifier_scores_edge_cases_and_filters_without_modifying_rows(spark):
    classifier = QualityClassifier.fit(*make_quality_training_data(spark))
    good_rows = [
        (20, generate_text(900)),
        (20, generate_text(900)),
        (None, generate_text(901, 300_000)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *good_rows,
        (21, generate_text(902).upper().replace(" ", "!! ")),
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), "score"
    )
    scores = classifier.score(docs).select("doc_id", "score", "predicted").collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert scores[0].score == scores[1].score
    filtered_df = classifier.filter(docs).filter("doc_id IS NULL OR doc_id >= 20")
    assert_same_rows(filtered_df, [(*row, "theirs", "theirs") for row in good_rows])
    assert classifier.score(documents(spark, [])).isEmpty()


def test_trees_fit_without_labels_accept_all_documents(spark):
    docs = documents(spark, [generate_text(1)])
    labels = make_dataframe(spark, LABEL_SCHEMA, [])
    assert QualityClassifier.fit(docs, labels).score(docs).first()[2:] == (0.5, 1)
    assert QualityRules.fit(docs.limit(0), labels).filter(docs).count() == 1


def test_rules_query_counts_match_duckdb(spark, data_dir, duck):
    counts = queries.quality_verdicts(spark, data_dir).drop("kept", "rule_score")
    assert_matches_sql(counts, duck, duckdb_sql.TEXT_COUNTS)


def test_classifier_query_is_accurate_on_holdout(spark, larger_data_dir):
    labels = read_dataset(spark, larger_data_dir, "labels")
    rows = (
        queries.quality_scores(spark, larger_data_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
