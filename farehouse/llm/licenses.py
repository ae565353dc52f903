"""Detect licence notices anywhere in a text, including rewrapped or slightly reworded ones.

MinHash LSH over overlapping windows of the text retrieves candidate templates. A candidate matches
only if a single span of the text contains enough of its shingles, counted exactly. Matching ignores
ASCII case, ASCII punctuation and line breaks.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from farehouse.llm.minhash import BandIndex
from farehouse.llm.tasks import Arrays, with_text_fields
from farehouse.llm.words import ALPHANUMERIC, Words

# Templates are sent to every task, so their total size is capped. This fits hundreds of full licences.
MAX_TEMPLATE_WORDS = 2**18

_MAX_PASSAGE_LENGTH = 16

_SCHEMA = (
    "licenses array<string>, license_matches array<struct<"
    "license: string, containment: double, n_shingles: long, first_word: long, end_word: long>>"
)


class _Match(NamedTuple):
    license: str
    containment: float
    n_shingles: int
    first_word: int
    end_word: int

    def mostly_within(self, other: "_Match") -> bool:
        overlap = min(self.end_word, other.end_word) - max(
            self.first_word, other.first_word
        )
        return 2 * overlap > self.end_word - self.first_word


class LicenseScanner:
    """A licence detector that splits templates into passages and indexes them by window size.

    A text matches if a span of at most twice the template's length contains at least the fraction
    `containment` of its distinct `width`-word shingles. If words were only substituted or deleted,
    the probability that LSH fails to retrieve such a template is at most `miss_chance`.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
        *,
        width: int = 3,
        containment: float = 0.8,
        miss_chance: float = 1e-6,
    ) -> None:
        words = Words.split(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
        )
        if (words.counts < width).any() or len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need {width} words each, {MAX_TEMPLATE_WORDS} at most."
            )
        shingle_starts, hashes = words.shingles(width)
        self._licenses = [name for name, _ in templates]
        self._width = width
        self._containment = containment
        self._shingles = np.split(
            hashes, shingle_starts.searchsorted(words.bounds[1:])
        )[:-1]
        self._known = pd.Index(np.unique(hashes))

        passages_by_stride = defaultdict(list)
        for template_id, shingles in enumerate(self._shingles):
            for passage in np.array_split(
                shingles, math.ceil(len(shingles) / _MAX_PASSAGE_LENGTH)
            ):
                passages_by_stride[1 << (len(passage) - 1).bit_length()].append(
                    (template_id, passage)
                )
        self.indexes, self._templates_of_passages = [], []
        for stride, entries in passages_by_stride.items():
            template_ids, passages = zip(*entries, strict=True)
            self.indexes.append(BandIndex(passages, stride, containment, miss_chance))
            self._templates_of_passages.append(np.array(template_ids))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan each full text and add its sorted `licenses` and their spans in `license_matches`.

        Each template is reported at its best span, the earliest if tied. Overlapping matches are
        resolved by most matching shingles, then highest containment, then licence name. A null or
        empty text has no licence. All rows are preserved, so duplicate rows get identical results
        and empty input gives empty output. The new columns overwrite any existing columns with the
        same names.
        """
        return with_text_fields(docs, self._scan_block, _SCHEMA)

    def _scan_block(self, texts: pa.Array) -> Arrays:
        words = Words.split(texts, ALPHANUMERIC)
        shingle_starts, hashes = words.shingles(self._width)
        offsets = shingle_starts.searchsorted(words.bounds)
        verified_matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for text_id, template_id in set(self._retrieve(hashes, offsets)):
            match = self._best_stretch(
                hashes[offsets[text_id] : offsets[text_id + 1]], template_id
            )
            if match.containment >= self._containment:
                verified_matches[text_id].append(match)
        matches = list(map(_resolve_competing_matches, verified_matches))
        licenses = [
            sorted({match.license for match in text_matches})
            for text_matches in matches
        ]
        return {"licenses": licenses, "license_matches": matches}

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (text index, template index) pairs that collide in an LSH band.

        Windows with no template shingles cannot collide, so their signatures are not computed.
        """
        hits = np.flatnonzero(self._known.get_indexer(hashes) >= 0)
        text_starts = offsets[offsets.searchsorted(hits, "right") - 1]
        for index, template_ids in zip(
            self.indexes, self._templates_of_passages, strict=True
        ):
            aligned_starts = hits - (hits - text_starts) % index.stride
            starts = np.union1d(
                np.maximum(aligned_starts - index.stride, text_starts), aligned_starts
            )
            text_ids = offsets.searchsorted(starts, "right") - 1
            positions = starts[:, None] + np.arange(2 * index.stride)
            windows, passages = index.collisions(
                hashes[positions.clip(max=offsets[text_ids + 1, None] - 1)]
            )
            yield from zip(
                text_ids[windows].tolist(), template_ids[passages].tolist(), strict=True
            )

    def _best_stretch(self, text_hashes: np.ndarray, template_id: int) -> _Match:
        """Find the earliest span with the most distinct template shingles, using a sliding window."""
        shingles = self._shingles[template_id]
        positions = np.flatnonzero(np.isin(text_hashes, shingles)).tolist()
        hit_hashes = text_hashes[positions].tolist()
        window_counts = Counter()
        left, best = 0, (0, 0, 0)
        for position, shingle in zip(positions, hit_hashes, strict=True):
            window_counts[shingle] += 1
            while window_counts[hit_hashes[left]] > 1 or position - positions[
                left
            ] >= 2 * len(shingles):
                window_counts[hit_hashes[left]] -= 1
                if not window_counts[hit_hashes[left]]:
                    del window_counts[hit_hashes[left]]
                left += 1
            if len(window_counts) > best[0]:
                best = len(window_counts), positions[left], position + self._width
        return _Match(
            self._licenses[template_id], best[0] / len(np.unique(shingles)), *best
        )


def _resolve_competing_matches(matches: list[_Match]) -> list[_Match]:
    selected_matches: list[_Match] = []
    for match in sorted(
        matches, key=lambda match: (-match.n_shingles, -match.containment, match)
    ):
        if not any(map(match.mostly_within, selected_matches)):
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.first_word)
