"""Tests for fuzzy matching, context weights and model training. All toxic examples are synthetic."""

import itertools
import zlib
from collections import Counter

import pytest

from farehouse.llm import queries, toxicity
from farehouse.llm.levenshtein import FuzzyLexicon, allowed_edits
from farehouse.llm.toxicity import ToxicityModel
from farehouse.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel.from_lexicon(
    {"idiot": 0.95, "loser": 0.9, "scum": 0.9, "worthless": 0.9},
    harmless=frozenset({"closer"}),
)

INSULTS = ["blorft", "snarkwit"]
LONG_TEXT = " ".join(f"w{i}" for i in range(2_400))


def make_toxicity_training_data(spark, extra_toxic_texts):
    toxic = [
        f"{generate_text(seed, 20)} {INSULTS[seed % 2]}" for seed in range(20)
    ] + extra_toxic_texts
    clean = [generate_text(seed, 20) for seed in range(100, 700)]
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    return documents(spark, toxic + clean), labels_df


def distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_levenshtein_automaton_matches_brute_force_search():
    terms = [
        "ab",
        "abab",
        "ababa",
        "aabba",
        "bbabaab",
        "abbabbab",
        "abbabbaaa",
        "bbbbbbbb",
    ]
    lexicon = FuzzyLexicon(terms)
    for length in range(11):
        for word in map(
            "".join, itertools.product("ab" if length > 6 else "abé", repeat=length)
        ):
            distances = [(distance(word, term), i) for i, term in enumerate(terms)]
            candidates = [
                pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
            ]
            assert lexicon.nearest(word) == min(candidates, default=None)


def test_score_flags_misspelled_insults_but_not_quotations(spark):
    labels_by_text = {
        "You are an IDIOT!": 1,
        "what an idi0t": 1,
        "you wortless thing": 1,
        'The sign read "open", scum, and then "shut".': 1,
        'An open quote " does not excuse a loser': 1,
        f"{generate_text(1, 300_000)} idiot": 1,
        'She said "you are an idiot" and left.': 0,
        "Il a écrit « loser » sur le mur.": 0,
        "The word idiot is an insult.": 0,
        "Come closer and scan the sum.": 0,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0),
    }
    rows = [*enumerate(labels_by_text), (0, "You are an IDIOT!"), (None, "loser")]
    scored_df = MODEL.score(
        add_conflicting_columns(
            make_dataframe(spark, DOCUMENT_SCHEMA, rows), "Score", "predicted"
        )
    )
    expected = [*enumerate(labels_by_text.values()), (0, 1), (None, 1)]
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        expected,
    )
    assert MODEL.score(documents(spark, [])).isEmpty()


def test_mentions_include_term_edit_distance_and_context_weight(spark):
    mentions_df = MODEL.mentions(documents(spark, ["You idiott", "", 'a "loser"']))
    assert_same_rows(
        mentions_df, [(0, "idiott", "idiot", 1, 1.0), (2, "loser", "loser", 0, 0.1)]
    )


def test_fit_learns_insults_but_not_benign_words_from_duplicated_toxic_text(spark):
    insults = ["blorft", "snarkwit"]
    toxic = [f"{generate_text(seed, 20)} {insults[seed % 2]}" for seed in range(30)]
    toxic += ["copied bystander phrase blorft"] * 8
    clean = (
        [generate_text(seed, 20) for seed in range(100, 300)] + ["a bloft"] * 3 + [None]
    )
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    model = ToxicityModel.fit(documents(spark, toxic + clean), labels_df)
    assert sorted(model.terms) == insults
    scored_df = model.score(
        documents(spark, ["blorrft", "snarkwit", "bloft", "copied bystander"])
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0]


def test_fit_deduplicates_long_toxic_text(spark):
    baseline_model = ToxicityModel.fit(
        *make_toxicity_training_data(spark, [f"{LONG_TEXT} blorft"])
    )
    model = ToxicityModel.fit(
        *make_toxicity_training_data(spark, [f"{LONG_TEXT} blorft"] * 300)
    )
    assert sorted(model.terms) == INSULTS
    assert model.weights == pytest.approx(baseline_model.weights)
    scored_df = model.score(documents(spark, [*INSULTS, LONG_TEXT]))
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0]


def test_fit_learns_insult_despite_thousands_of_higher_ranked_candidates(spark):
    variants = [f"{LONG_TEXT} blorft {i}" for i in range(20)]
    model = ToxicityModel.fit(*make_toxicity_training_data(spark, variants))
    assert sorted(model.terms) == INSULTS


def test_distributed_fit_matches_driver_side_fit(spark, monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    # Each iteration runs a Spark job, and a few are enough to compare the two code paths.
    monkeypatch.setattr(toxicity, "_FITTING_STEPS", 3)
    training_data = make_toxicity_training_data(
        spark, ['a "blorft"', "blorrft snarkwit", "unexplained"]
    )
    driver_model = ToxicityModel.fit(*training_data)
    monkeypatch.setattr(toxicity, "_CUES_IN_MEMORY", 0)
    distributed_model = ToxicityModel.fit(*training_data)
    assert sorted(distributed_model.terms) == sorted(driver_model.terms) == INSULTS
    assert distributed_model.weights == pytest.approx(driver_model.weights)
    assert distributed_model.base_rate == pytest.approx(driver_model.base_rate)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, None)]])
def test_model_fit_without_toxic_examples_predicts_non_toxic(spark, marks):
    docs_df = documents(spark, ["idiot", None])
    scored_df = ToxicityModel.fit(
        docs_df, make_dataframe(spark, LABEL_SCHEMA, marks)
    ).score(docs_df)
    assert [row.predicted for row in scored_df.collect()] == [0, 0]


def test_toxicity_query_meets_holdout_recall_and_false_positive_targets(
    spark, larger_data_dir
):
    labels_df = read_dataset(spark, larger_data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, larger_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 1.5 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
