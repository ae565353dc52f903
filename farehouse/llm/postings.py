"""Phrase search for word windows over the posting lists of one index segment."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    lengths_to_offsets,
    chunk_by_cost,
    from_list_array,
    parent_indices,
    concat_ranges,
)
from farehouse.llm.words import ALPHANUMERIC, Words

_NO_TERM = -1
_POSITION_BITS = 32
_CANDIDATES_PER_BATCH = 2**19


def build_inverted_index(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct terms, their sorted positions, and their frequencies."""
    encoded = words.strings().dictionary_encode()
    term_ids = np.asarray(encoded.indices, dtype=np.int64)
    postings = np.sort((term_ids << _POSITION_BITS) + np.arange(len(words)))
    return encoded.dictionary, postings.astype(np.int32), np.bincount(term_ids)


@dataclass(frozen=True)
class Windows:
    """The distinct word windows of each test item, stored as rows of indices into `terms`."""

    item_ids: pa.Array
    terms: pa.Array
    items: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "Windows":
        """Build sliding `width`-word windows per (item_id, text); a shorter item is one window."""
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        item_idx = parent_indices(window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        term_ids = np.asarray(encoded.indices).take(positions, mode="clip")
        rows = np.where(
            positions < words.bounds[item_idx + 1, None], term_ids, _NO_TERM
        )
        distinct = np.unique(np.column_stack((item_idx.astype(np.int32), rows)), axis=0)
        item_ids = items["item_id"].combine_chunks()
        return cls(item_ids, encoded.dictionary, distinct[:, 0], distinct[:, 1:])


class SegmentSearch:
    """Matches query windows against one segment's posting lists for their terms."""

    def __init__(self, windows: Windows, postings: pa.Table, slop: int) -> None:
        term_ids = np.asarray(
            pc.index_in(postings["term"], windows.terms), dtype=np.int64
        )
        order = np.argsort(term_ids)
        positions, lengths = from_list_array(postings["positions"].take(order))
        self._windows, self._slop = windows, slop
        self._lengths = np.zeros(len(windows.terms), np.int64)
        self._lengths[term_ids[order]] = lengths
        self._firsts = lengths_to_offsets(self._lengths)
        # Pack all posting lists into one sorted array so one binary search covers any mix of terms.
        keys = (np.repeat(term_ids[order], lengths) << _POSITION_BITS) + positions
        self._keys = np.append(keys, len(windows.terms) << _POSITION_BITS)

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item index, start and end of every match, in batches of bounded size."""
        rows = self._windows.rows
        lengths = np.where(rows == _NO_TERM, len(self._keys), self._lengths[rows])
        min_lengths = lengths.min(axis=1)
        candidates = np.flatnonzero(min_lengths > 0)
        for chunk in chunk_by_cost(
            min_lengths[candidates] * (self._slop + 1), _CANDIDATES_PER_BATCH
        ):
            batch = candidates[chunk]
            terms = rows[batch].astype(np.int64)
            window_idx, start = self._intersect(
                terms, np.argsort(lengths[batch], axis=1)
            )
            end, is_match = self._follow(terms[window_idx], start)
            yield self._windows.items[batch[window_idx[is_match]]], start[
                is_match
            ], end[is_match]

    def _intersect(
        self, terms: np.ndarray, frequency_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-aligned posting lists to get candidate (window, start) pairs."""
        offset = frequency_order[:, 0]
        rarest = terms[np.arange(len(terms)), offset]
        window_idx = parent_indices(self._lengths[rarest])
        positions = self._keys[
            concat_ranges(self._firsts[rarest], self._lengths[rarest])
        ].astype(np.int32)
        starts = np.maximum(
            (positions - offset[window_idx])[:, None] - np.arange(self._slop + 1), 0
        )
        candidates = np.unique((window_idx[:, None] << _POSITION_BITS) + starts)
        window_idx, start = np.divmod(candidates, 2**_POSITION_BITS)
        for offsets in frequency_order.T[1:]:
            offset = offsets[window_idx]
            term = terms[window_idx, offset]
            expected = start + offset
            within_slop = (term == _NO_TERM) | (
                self._next(term, expected) <= expected + self._slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        return window_idx, start

    def _follow(
        self, terms: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match terms in order; return each window's end and whether it matches within the slop."""
        end = start + 1
        for term in terms.T[1:]:
            next_end = np.minimum(self._next(term, end) + 1, np.iinfo(np.int32).max)
            end = np.where(term == _NO_TERM, end, next_end)
        max_span = (terms != _NO_TERM).sum(axis=1) + self._slop
        return end, (self._next(terms[:, 0], start) == start) & (
            end - start <= max_span
        )

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after `position`, or an out-of-range sentinel."""
        base = term << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, base + position)] - base


def merge_overlaps(
    item: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the overlapping spans of each item."""
    order = np.lexsort((start, item))
    item = item[order]
    start = start[order]
    end = end[order]
    base = item.astype(np.int64) << _POSITION_BITS
    is_new_span = np.ones(len(item), bool)
    is_new_span[1:] = (base + start)[1:] >= np.maximum.accumulate(base + end)[:-1]
    return (
        item[is_new_span],
        start[is_new_span],
        np.maximum.reduceat(end, np.flatnonzero(is_new_span)),
    )
