"""MinHash LSH index for finding short passages that a window of shingles may contain."""

import math
from collections.abc import Sequence

import numpy as np

from farehouse.llm.arrays import chunk_by_cost, parent_indices, concat_ranges

# Two 32-bit MinHash values form one 64-bit band key.
ROWS_PER_BAND = 2

_CELLS_PER_BATCH = 2**18


def bands_needed(similarity: float, miss_chance: float) -> int:
    """Return the band count that caps the miss rate at `miss_chance` for a Jaccard similarity."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(similarity**ROWS_PER_BAND)))


class BandIndex:
    """An LSH index of passages of up to `stride` shingles, queried with windows twice that long.

    Windows start every `stride` shingles, so any copy of a passage fits entirely within one. If a
    window holds the fraction `containment` of a passage, their Jaccard similarity has a known
    lower bound, which determines the number of bands.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        stride: int,
        containment: float,
        miss_chance: float,
    ) -> None:
        sizes = np.array([len(np.unique(passage)) for passage in passages])
        min_overlap = np.ceil(containment * sizes - 1e-9)
        self.stride = stride
        self.least_similarity = float(
            (min_overlap / (2 * stride + sizes - min_overlap)).min()
        )
        self.bands = bands_needed(self.least_similarity, miss_chance)
        shape = 2, self.bands * ROWS_PER_BAND
        factors, self._shifts = np.random.default_rng(stride).integers(
            0, 2**32, shape, np.uint32
        )
        self._factors = factors | 1
        keys = np.concatenate(
            [self._band_keys(passage[None, :]) for passage in passages]
        )
        order = np.argsort(keys)
        self._keys, self._passages = keys[order], order // self.bands

    def collisions(self, windows: np.ndarray) -> np.ndarray:
        """Return distinct (window, passage) index pairs sharing a band key. Windows are rows."""
        pairs = [np.zeros(0, np.int64)]
        for chunk in chunk_by_cost(np.full(len(windows), self.bands), _CELLS_PER_BATCH):
            keys = self._band_keys(windows[chunk])
            starts = self._keys.searchsorted(keys)
            counts = self._keys.searchsorted(keys, "right") - starts
            window_idx = chunk.start + parent_indices(counts) // self.bands
            pairs.append(
                np.unique(
                    (window_idx << 32) + self._passages[concat_ranges(starts, counts)]
                )
            )
        return np.array(np.divmod(np.concatenate(pairs), 2**32))

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = np.full((len(windows), len(self._factors)), 2**32 - 1, np.uint32)
        for shingles in windows.astype(np.uint32).T:
            np.minimum(
                signatures,
                shingles[:, None] * self._factors + self._shifts,
                out=signatures,
            )
        return signatures.view(np.uint64).ravel()
