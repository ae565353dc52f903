"""Test language model training, normalisation, and counts against a pure Python reference."""

import math
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from farehouse.limits import HOT_KEY_ROWS
from farehouse.llm import log_bilinear, queries
from farehouse.llm.language_model import LanguageModel, TrainingConfig
from farehouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    NON_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.rows import make_dataframe


def reference_base_scores(training_texts, rows):
    def tokenize(text):
        return [*split_words(text, NON_SPACE), "the end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


def test_network_learns_token_order_and_probabilities_sum_to_one():
    sequence, vocab_size = np.arange(30_000) % 40, 40
    untrained = LogBilinear.untrained(
        np.full(vocab_size, 1 / vocab_size), context=2, width=16
    )
    trainer = NoiseContrastiveTrainer(untrained, 0.3, noise=2, batch_tokens=256, seed=0)
    trainer.learn(sequence, np.array([len(sequence)]))
    continuations = np.array([[5, 6, next_token] for next_token in range(vocab_size)])
    probs = np.exp(
        trainer.network.log_probabilities(continuations.ravel(), np.full(vocab_size, 3))
    )
    assert probs[2::3].sum() == pytest.approx(1, abs=1e-5)
    assert probs[2::3][7] > 0.7


def test_edge_case_scores_are_exact_with_small_frequent_token_table(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30, vocabulary=1 + seed) for seed in range(40)),
    ]
    model = LanguageModel.fit(
        documents(spark, texts), TrainingConfig(context=1, listed_tokens=30)
    )
    assert 0 < len(model.frequent.counts) < 15

    rows = [
        *enumerate(texts),
        (8, texts[8]),
        (None, "never seen"),
        (99, generate_text(1, 300_000, 90)),
    ]
    scored = model.score(
        add_conflicting_columns(
            make_dataframe(spark, DOCUMENT_SCHEMA, rows), "token", "row", "score"
        )
    )
    assert_same_rows(scored.drop("score"), reference_base_scores(texts, rows))


def test_salting_preserves_scores_for_tokens_skewed_only_at_inference(spark, configure):
    texts = ["the " * 200 + "seldom"]
    model = LanguageModel.fit(
        documents(spark, texts), TrainingConfig(listed_tokens=4, slices=1)
    )
    configure(HOT_KEY_ROWS.setting, 7)
    rows = [(n, "the " + "seldom unseen " * n) for n in range(30)]
    scored = model.score(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    assert_same_rows(scored.drop("score"), reference_base_scores(texts, rows))


def test_tokens_meeting_min_count_get_embeddings_beyond_listed_tokens_limit(spark):
    text = " ".join(f"w{i}" for i in range(17_000))
    docs = documents(spark, [text] * 5 + ["seldom"])
    model = LanguageModel.fit(docs, TrainingConfig(listed_tokens=30, slices=1))
    assert model.frequent.symbols == 17_001
    assert len(np.unique(model.network.weights[1:17_002], axis=0)) == 17_001


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(documents(spark, []), TrainingConfig(slices=1))
    assert_same_rows(model.score(documents(spark, ["a b"])), [(0, 3, 0, 0.0, 0.0)])
    assert model.score(documents(spark, [])).isEmpty()


def test_query_counts_are_exact_and_model_beats_baseline_on_holdout(
    spark, data_dir, duck
):
    rows = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    train_texts = {n: text for n, text in rows if zlib.crc32(str(n).encode()) % 5 != 1}
    result = queries.language_model_scores(spark, data_dir).collect()
    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result
    ]
    assert_same_rows(base_scores, reference_base_scores(train_texts.values(), rows))
    assert {row.doc_id for row in result if not row.held_out} == train_texts.keys()
    assert {row.train_tokens for row in result} == {
        sum(r.n_tokens for r in result if not r.held_out)
    }
    held_out = [row for row in result if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.03 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("spread", [0.3, 4.0])
def test_scores_match_reference_softmax_and_clip_only_extreme_logits(
    monkeypatch, spread
):
    rng = np.random.default_rng(0)
    unigram = 1 / np.arange(1, 61)
    network = LogBilinear.untrained(unigram / unigram.sum(), context=1, width=4)
    network.weights[:-4] = rng.normal(0, spread, network.weights[:-4].shape)
    symbols = rng.integers(0, 60, 200)
    lengths = np.array([200])

    def log_softmax(vector, start, prior, target):
        logits = network.weights[start : start + len(prior)] @ vector.astype(float)
        unnormalised = prior * np.exp(logits.clip(-60, 60))
        return math.log(unnormalised[target] / unnormalised.sum())

    expected = []
    for vector, symbol in zip(
        network.inputs(network.histories(symbols, lengths)), symbols
    ):
        start, end = network.class_bounds[network.classes[symbol] :][:2]
        class_log_prob = log_softmax(
            vector, 60, network.class_unigram, network.classes[symbol]
        )
        expected.append(
            class_log_prob
            + log_softmax(vector, start, network.unigram[start:end], symbol - start)
        )

    spy = Mock(wraps=log_bilinear._normalisers)
    monkeypatch.setattr(log_bilinear, "_normalisers", spy)
    assert network.log_probabilities(symbols, lengths) == pytest.approx(
        expected, abs=1e-4
    )
    assert any(call.kwargs["clip"] for call in spy.call_args_list) == (spread > 1)
