"""Tests comparing batch tokenization, shingling and text statistics to a pure Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import words
from farehouse.llm.arrays import chunk_by_cost
from farehouse.llm.statistics import COUNTS, RATIOS, measure
from tests.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    EDGE_CASE_TEXTS,
    make_ngrams,
    split_words,
)

FRAGMENTS = [
    "a",
    "A",
    "b ",
    "a b c ",
    "\n",
    " ",
    "\r",
    "é",
    "#",
    "7",
    "\x00",
    "abcdefgh",
    "😀",
]
BLOCKS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [(words.NON_SPACE, NON_SPACE), (words.ALPHANUMERIC, ALPHANUMERIC)],
    ids=["non-space", "alphanumeric"],
)
@HYPOTHESIS_SETTINGS
@given(texts=BLOCKS)
def test_tokens_match_reference_and_shingle_hashes_are_one_to_one(
    alphabet, pattern, texts
):
    actual = words.Words.split(pa.array(["cut off", *texts])[1:], alphabet)
    expected = [split_words(text, pattern) for text in texts]
    assert actual.strings().to_pylist() == [
        token for tokens in expected for token in tokens
    ]
    assert actual.counts.tolist() == list(map(len, expected))
    shingles = [shingle for tokens in expected for shingle in make_ngrams(tokens, 3)]
    hashes = actual.shingles(3, or_whole=True)[1]
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def plain_counts(text):
    tokens = split_words(text, NON_SPACE, lower=False)
    lines = [line for line in text.split("\n") if split_words(line, NON_SPACE)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@HYPOTHESIS_SETTINGS
@given(texts=BLOCKS)
def test_text_counts_are_independent_of_other_texts_in_batch(texts):
    texts = [*texts, *texts, *EDGE_CASE_TEXTS[1:]]
    stats = measure(pa.array(texts))
    assert list(zip(*map(stats.get, COUNTS), strict=True)) == list(
        map(plain_counts, texts)
    )
    assert all(np.isfinite(stats[name]).all() for name in RATIOS)


def test_chunk_by_cost_respects_limit_and_covers_all_elements():
    chunks = list(chunk_by_cost(np.array([2, 2, 0, 9, 1, 0]), 4))
    assert chunks == [slice(0, 3), slice(3, 4), slice(4, 6)]
