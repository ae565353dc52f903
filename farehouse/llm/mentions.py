"""Find lexicon terms in texts and weight them by whether the context suggests quoting or abuse."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.levenshtein import MAX_EDITS, FuzzyLexicon
from farehouse.llm.words import ALPHANUMERIC, Words
from farehouse.llm.worker import get_or_build_cached

# English, German, French and Spanish words that indicate direct address.
SECOND_PERSON_WORDS = (
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)

# Words in the same languages that indicate reported speech or discussion of a word.
REPORTING_WORDS = (
    "said says wrote called quoted reported word words term slur insult "
    "sagte schrieb nannte zitiert wort begriff beleidigung "
    "déclaré écrit traité cité mot terme insulte "
    "dijo escribió llamó citó palabra término insulto"
).split()

# Window sizes, in words on each side of a term, for context cues and for quotation marks.
CONTEXT_WORDS = 4
QUOTATION_WORDS = 12

# Multipliers applied to a mention's weight for each quotation cue.
_REPORTING_WORD_WEIGHT = 0.3
_QUOTATION_WEIGHT = 0.1


class Mentions(NamedTuple):
    """The text index, matched word, term index, edit distance and context weight per mention."""

    text: np.ndarray
    word: pa.Array
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase the texts, normalise typographic punctuation and split into words."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[«»“”„]", '"')
    return Words.split(
        pc.replace_substring_regex(normalized, "[‘’…–—¿¡ ]", " "), ALPHANUMERIC
    )


def find_mentions(
    texts: pa.Array,
    terms: tuple[str, ...],
    allowlist: frozenset[str],
    max_edits: int = MAX_EDITS,
) -> Mentions:
    """Find exact and fuzzy matches of the terms, excluding words in `allowlist`."""
    words = tokenize_normalized(texts)
    find_nearest = get_or_build_cached(FuzzyLexicon, terms, max_edits).nearest
    encoded = words.strings().dictionary_encode()
    matches = np.full((len(encoded.dictionary), 2), -1)
    for word_id, word in enumerate(encoded.dictionary.to_pylist()):
        if (match := find_nearest(word)) and word not in allowlist:
            matches[word_id] = match
    word_ids = np.asarray(encoded.indices)
    positions = np.flatnonzero((matches[:, 0] >= 0)[word_ids])
    edits, term_ids = matches[word_ids[positions]].T
    matched_words = encoded.dictionary.take(word_ids[positions])
    return Mentions(
        words.owners[positions],
        matched_words,
        term_ids,
        edits,
        _context_weights(words, encoded, positions),
    )


def _context_weights(
    words: Words, encoded: pa.DictionaryArray, positions: np.ndarray
) -> np.ndarray:
    """Weight each mention, from 1 for direct abuse down to almost 0 for a reported quotation.

    Reporting words do not reduce the weight of an unquoted mention near a second-person word.
    """
    start, end = _window_bounds(words, positions, CONTEXT_WORDS)

    def count_nearby(cues: list[str]) -> np.ndarray:
        is_cue = np.asarray(pc.is_in(encoded.dictionary, pa.array(cues)))
        cue_positions = np.flatnonzero(is_cue[np.asarray(encoded.indices)])
        return cue_positions.searchsorted(end) - cue_positions.searchsorted(start)

    reporting_weights = _REPORTING_WORD_WEIGHT ** count_nearby(REPORTING_WORDS)
    unquoted_weights = np.where(
        count_nearby(SECOND_PERSON_WORDS) > 0, 1.0, reporting_weights
    )
    return np.where(
        _in_quotation_marks(words, positions),
        _QUOTATION_WEIGHT * reporting_weights,
        unquoted_weights,
    )


def _in_quotation_marks(words: Words, positions: np.ndarray) -> np.ndarray:
    """Flag words inside a quote that opens on their line, with both marks in the quote window."""
    start, end = _window_bounds(words, positions, QUOTATION_WORDS)
    quotes = np.append(np.flatnonzero(words.data == ord('"')), len(words.data))
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")))
    line_starts = line_offsets[
        line_offsets.searchsorted(words.starts[positions], "right") - 1
    ]
    close_idx = quotes.searchsorted(words.starts[positions])
    is_open = (close_idx - quotes.searchsorted(line_starts)) % 2 == 1
    is_closed = quotes[close_idx] < words.text_bounds[words.owners[positions] + 1]
    quote_start, quote_end = words.starts.searchsorted(
        [quotes[close_idx - 1], quotes[close_idx]]
    )
    return is_open & is_closed & (quote_start >= start) & (quote_end <= end)


def _window_bounds(
    words: Words, positions: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    text_idx = words.owners[positions]
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]
    return np.maximum(positions - radius, text_start), np.minimum(
        positions + radius + 1, text_end
    )
