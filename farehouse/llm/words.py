"""Vectorised word tokenisation and hashing for blocks of texts, with no per-word Python loop."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64_mix,
)

WHITE_SPACE = b" \t\n\v\f\r"


def build_word_byte_mask(separators: Iterable[int]) -> bytes:
    """Build a lookup table that flags word bytes. Separators must be ASCII and include newline."""
    excluded = set(separators)
    return bytes(value not in excluded for value in range(256))


# Words are delimited by ASCII whitespace.
NON_SPACE = build_word_byte_mask(WHITE_SPACE)

# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = build_word_byte_mask(
    value for value in range(128) if not chr(value).isalnum()
)

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A buffer of newline-terminated UTF-8 texts and the byte offsets of their words."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: bytes, *, lower: bool = True
    ) -> "Words":
        """Split non-null texts into words, lowercasing ASCII letters by default."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        text_bounds = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
        content = (
            terminated.buffers()[2][: text_bounds[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        is_word_byte = np.frombuffer(b"\0" + content.translate(word_byte_mask), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        data = np.frombuffer(content.lower() if lower else content, np.uint8)
        return cls(data, text_bounds, boundaries[0::2].copy(), boundaries[1::2].copy())

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.zeros(2 * len(self) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data)
        gaps_and_words = pa.StringArray.from_buffers(2 * len(self), *buffers)
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def shingles(
        self, width: int, *, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every `width`-word shingle in each text.

        With `or_whole`, a text with at least one word but fewer than `width` gives one short shingle.
        """
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        shingle_hashes = self.hashes.copy()
        for offset in range(1, min(width, len(self))):
            prefix = shingle_hashes[:-offset]
            extended = (prefix ^ (prefix >> np.uint64(29))) * _HASH_STEP + self.hashes[
                offset:
            ]
            np.copyto(prefix, extended, where=remaining[:-offset] > offset)
        is_start = remaining >= width
        if or_whole:
            is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), splitmix64_mix(shingle_hashes[is_start])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span that depends only on the span's content."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return splitmix64_mix(
            splitmix64_mix(chunks) + remaining.astype(np.uint64) * _HASH_STEP
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        n_extra = (lengths[long_spans] - 1) // 8
        offsets = np.repeat(starts[long_spans], n_extra) + 8 * concat_ranges(
            np.ones_like(n_extra), n_extra
        )
        extra_hashes = hash_chunks(
            offsets, np.repeat(ends[long_spans], n_extra) - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra)[:-1]
        )
    return hashes
