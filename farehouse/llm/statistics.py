"""Language-agnostic text statistics: character, word and line counts and ratios."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.arrays import parent_indices
from farehouse.llm.tasks import with_text_fields
from farehouse.llm.words import NON_SPACE, WHITE_SPACE, Words, hash_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RATIOS = (
    "chars_per_word",
    "words_per_line",
    "symbols_per_word",
    "exclamations_per_word",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "short_word_share",
    "single_use_share",
    "top_word_share",
    "stutter_share",
    "repeat_word_share",
    "dup_line_share",
    "closed_line_share",
)

# Input features for the quality models.
FEATURES = ("n_words", *RATIOS)

COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b'.?!"'
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SHORT_WORD_BYTES = (2, 3)
_REPEAT_WIDTH = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns for each full text. All are 0 if it has no words."""
    schema = ", ".join([COUNTS_SCHEMA, *(f"{name} double" for name in RATIOS)])
    return with_text_fields(docs, measure, schema)


def collect_labelled_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's feature matrix and labels to the driver, sorted by `doc_id`."""
    table = (
        with_statistics(sample_df)
        .select("doc_id", "label", *FEATURES)
        .toArrow()
        .sort_by("doc_id")
    )
    return feature_matrix(table), np.asarray(table["label"])


def feature_matrix(statistics: dict[str, np.ndarray] | pa.Table) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [np.asarray(statistics[name], dtype=float) for name in FEATURES]
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNTS` and `RATIOS` for a block. Words are whitespace-delimited and case-sensitive.

    `word_chars` counts code points in words, `n_symbols` counts the characters #*$%&|<>,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by any trigram that occurs more than once.
    """
    words = Words.split(texts, NON_SPACE, lower=False)
    sizes = np.diff(words.text_bounds)
    n_words = words.counts
    bin_indices = parent_indices(sizes) * 256 + words.data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    word_chars = sizes - count_bytes(WHITE_SPACE) - count_bytes(_CONTINUATION_BYTES)
    n_lines, n_dup_lines, n_terminal_punct_lines = _line_counts(words)
    n_repeat_words = words.count_per_text(_in_repeated_ngram(words))
    term_freqs = _term_frequencies(words.hashes, words.owners)
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, words.owners, term_freqs)
    is_short = np.isin(words.ends - words.starts, _SHORT_WORD_BYTES)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "chars_per_word": _safe_ratio(word_chars, n_words),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "symbols_per_word": _safe_ratio(count_bytes(_SYMBOLS), n_words),
        "exclamations_per_word": _safe_ratio(count_bytes(b"!"), n_words),
        "upper_case_share": _safe_ratio(
            count_bytes(string.ascii_uppercase.encode()), word_chars
        ),
        "digit_share": _safe_ratio(count_bytes(string.digits.encode()), word_chars),
        "punctuation_share": _safe_ratio(
            count_bytes(string.punctuation.encode()), word_chars
        ),
        "short_word_share": _safe_ratio(words.count_per_text(is_short), n_words),
        "single_use_share": _safe_ratio(words.count_per_text(term_freqs == 1), n_words),
        "top_word_share": _safe_ratio(max_term_freqs, n_words),
        "stutter_share": _safe_ratio(
            words.count_per_text(_equals_previous(words)), n_words
        ),
        "repeat_word_share": _safe_ratio(n_repeat_words, n_words),
        "dup_line_share": _safe_ratio(n_dup_lines, n_lines),
        "closed_line_share": _safe_ratio(n_terminal_punct_lines, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _term_frequencies(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    codes, _ = pd.factorize(hashes + text_indices.astype(np.uint64))
    return np.bincount(codes)[codes]


def _equals_previous(words: Words) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return mask


def _in_repeated_ngram(words: Words) -> np.ndarray:
    starts, hashes = words.shingles(_REPEAT_WIDTH)
    repeated_starts = starts[_term_frequencies(hashes, words.owners[starts]) > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _line_counts(words: Words) -> list[np.ndarray]:
    """Count each text's non-blank lines, duplicate lines and lines with terminal punctuation."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate(([0], ends[:-1] + 1))
    cumulative_words = np.searchsorted(words.starts, ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_word_indices = cumulative_words[has_words] - 1
    text_indices = words.owners[last_word_indices]
    keys = hash_spans(
        words.data, starts[has_words], ends[has_words]
    ) + text_indices.astype(np.uint64)
    has_terminal_punct = np.isin(
        words.data[words.ends[last_word_indices] - 1], list(_SENTENCE_ENDS)
    )
    index_groups = (
        text_indices,
        text_indices[pd.Index(keys).duplicated()],
        text_indices[has_terminal_punct],
    )
    return [
        np.bincount(indices, minlength=len(words.counts)) for indices in index_groups
    ]
