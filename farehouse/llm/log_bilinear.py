"""A log-bilinear language model over a fixed vocabulary.

The embeddings of the preceding tokens are multiplied by their position matrices and summed into a
predicted vector. Its dot product with a token's output embedding shifts that token's
log-probability from its unigram value (Mnih and Hinton, 2007). A two-level softmax, over frequency
classes and then tokens within a class, keeps exact normalisation cheap. Training avoids
normalisation by using noise-contrastive estimation (Mnih and Teh, 2012) at both levels.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from farehouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from farehouse.llm.boosting import sigmoid

_TOKENS_PER_BATCH = 2**11
_CELLS_PER_BATCH = 3 * 2**14
_GRID_CELLS = 2**17
_MAX_LOGIT = 60.0
_MIN_NORMALIZER = math.exp(20 - _MAX_LOGIT)
_BITS_PER_NAT = math.log2(math.e)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with all learned parameters stacked in `weights`.

    In order, the rows hold the output token embeddings, the class embeddings, the context token
    embeddings, the start-of-text embedding, and the position matrices.
    """

    unigram: np.ndarray
    class_bounds: np.ndarray
    context: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, context: int, width: int) -> "LogBilinear":
        """Initialise a model that predicts `unigram`, which should be roughly sorted."""
        if context < 1 or width < 2 or width % 2:
            raise ValueError("A network needs some context and an even width.")
        mass = np.sqrt(unigram)
        bins = (
            (np.cumsum(mass) - mass) / mass.sum() * math.isqrt(len(unigram))
        ).astype(int)
        class_bounds = lengths_to_offsets(np.unique(bins, return_counts=True)[1])
        targets = np.zeros((len(unigram) + len(class_bounds) - 1, width), np.float32)
        contexts = np.random.default_rng(0).normal(0, 0.05, (len(unigram) + 1, width))
        weights = np.vstack(
            [targets, contexts, *[np.eye(width)] * context], dtype=np.float32
        )
        return cls(unigram, class_bounds, context, weights)

    @cached_property
    def classes(self) -> np.ndarray:
        """The class ID of each token in the vocabulary."""
        return parent_indices(np.diff(self.class_bounds))

    @cached_property
    def class_unigram(self) -> np.ndarray:
        """The unigram probability of each class."""
        return np.add.reduceat(self.unigram, self.class_bounds[:-1])

    @property
    def position_matrices(self) -> np.ndarray:
        """The matrices of all context positions, stacked vertically."""
        return self.weights[-self.context * self.weights.shape[1] :]

    def histories(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the row indices of each token's context embeddings, given the text lengths."""
        row_offset = len(self.unigram) + len(self.class_unigram)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        context_tokens = [
            np.where(positions >= lag, np.roll(tokens, lag), len(self.unigram))
            for lag in range(1, self.context + 1)
        ]
        return row_offset + np.column_stack(context_tokens)

    def inputs(self, histories: np.ndarray) -> np.ndarray:
        """Return the concatenated context embeddings of each token."""
        return self.weights.take(histories, axis=0).reshape(len(histories), -1)

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's exactly normalised log-probability (base e) given its context."""
        histories = self.histories(tokens, lengths)
        batches = np.array_split(histories, len(tokens) // _TOKENS_PER_BATCH + 1)
        predicted = np.vstack(
            [self.inputs(batch) @ self.position_matrices for batch in batches]
        )
        classes = self.classes[tokens]
        log_probs = self._choose(
            predicted, len(self.unigram), self.class_unigram, classes
        )
        by_class = np.argsort(
            classes.astype(np.min_scalar_type(self.classes[-1])), kind="stable"
        )
        for class_id, indices in enumerate(
            np.split(by_class, np.bincount(classes).cumsum()[:-1])
        ):
            start, end = self.class_bounds[class_id : class_id + 2]
            class_predicted = predicted.take(indices, axis=0)
            prior = self.unigram[start:end]
            log_probs[indices] += self._choose(
                class_predicted, start, prior, tokens[indices] - start
            )
        return log_probs

    def _choose(
        self,
        predicted: np.ndarray,
        row_offset: int,
        prior: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log-softmax of the targets, with logits clipped to +/- `_MAX_LOGIT`."""
        vectors = self.weights[row_offset : row_offset + len(prior)]
        with np.errstate(over="ignore", invalid="ignore"):
            totals = _normalisers(predicted, vectors, prior, clip=False)
        # Within these bounds no logit exceeds the maximum, and any below the minimum is negligible.
        lower = prior.sum() * _MIN_NORMALIZER
        upper = prior.min() * math.exp(_MAX_LOGIT)
        if (needs_clipping := ~((totals > lower) & (totals < upper))).any():
            totals[needs_clipping] = _normalisers(
                predicted[needs_clipping], vectors, prior, clip=True
            )
        logits = np.einsum("td,td->t", predicted, vectors.take(targets, axis=0))
        return np.log(prior[targets] / totals) + logits.clip(-_MAX_LOGIT, _MAX_LOGIT)


def _normalisers(
    predicted: np.ndarray, vectors: np.ndarray, prior: np.ndarray, *, clip: bool
) -> np.ndarray:
    """Return the softmax denominator, sum(prior * exp(logit)), for each predicted vector.

    This is the hot path of scoring. `exp2` costs half as much as `exp`, and all batches reuse one
    buffer that stays in the CPU cache.
    """
    scaled = np.multiply(vectors.T, _BITS_PER_NAT, order="C")
    weights = prior.astype(np.float32)
    batch_size = max(1, _CELLS_PER_BATCH // len(prior))
    totals = np.empty(len(predicted), np.float32)
    buffer = np.empty((min(batch_size, len(predicted)), len(prior)), np.float32)
    for start in range(0, len(predicted), batch_size):
        batch = predicted[start : start + batch_size]
        logits = np.matmul(batch, scaled, out=buffer[: len(batch)])
        if clip:
            logits.clip(
                -_MAX_LOGIT * _BITS_PER_NAT, _MAX_LOGIT * _BITS_PER_NAT, out=logits
            )
        np.matmul(
            np.exp2(logits, out=logits), weights, out=totals[start : start + batch_size]
        )
    return totals


class _IntervalLookup:
    """Speeds up `searchsorted` on values in [0, 1] by resolving most through a lookup table."""

    def __init__(self, bounds: np.ndarray, side: str) -> None:
        self._bounds, self._side = bounds, side
        indices = bounds.searchsorted(np.arange(_GRID_CELLS + 2) / _GRID_CELLS, side)
        self._grid = np.where(indices[:-1] == indices[1:], indices[:-1], -1).astype(
            np.int32
        )

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Return the same insertion indices as `searchsorted`."""
        indices = self._grid.take((numbers * _GRID_CELLS).astype(np.intp))
        misses = np.flatnonzero(indices < 0)
        indices.put(misses, self._bounds.searchsorted(numbers.take(misses), self._side))
        return indices


class NoiseContrastiveTrainer:
    """Trains a copy of a model with Adagrad to distinguish observed tokens from noise samples."""

    def __init__(
        self,
        start: LogBilinear,
        learning_rate: float,
        noise: int,
        batch_tokens: int,
        seed: int,
    ) -> None:
        # A plain copy would keep the unpickled dtype, which makes `np.add.at` many times slower.
        self.network = replace(start, weights=start.weights.astype(np.float32))
        self.uses = np.zeros(len(start.weights), np.int64)
        self._squares = np.ones(len(start.weights), np.float32)
        # View each pair of weights as one complex number to halve the number of scatter-adds.
        self._pair_columns = self.network.weights.view(np.complex64).T
        self._rate = learning_rate
        self._noise = noise
        self._batch_tokens = batch_tokens
        self._random = np.random.default_rng(seed)
        self._cumulative = np.concatenate(([0], np.cumsum(start.unigram)))
        self._classes = _IntervalLookup(
            self._cumulative[start.class_bounds[1:-1]], "left"
        )
        self._symbols = _IntervalLookup(self._cumulative[1:-1], "right")

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one shuffled epoch over the tokens of texts with the given lengths."""
        network = self.network
        order = self._random.permutation(len(tokens))
        histories = network.histories(tokens, lengths).take(order, axis=0)
        candidates = self._candidates(tokens[order])
        for start in range(0, len(tokens), self._batch_tokens):
            batch = slice(start, start + self._batch_tokens)
            self._step(histories[batch], candidates[:, batch].copy())
        for rows in (histories, candidates):
            np.add.at(self.uses, rows.ravel(), 1)
        self.uses[-len(network.position_matrices) :] += len(tokens)

    def _candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return row indices of the true classes, the true tokens, then unigram noise for each."""
        network = self.network
        shape = (self._noise, len(tokens))
        classes = network.classes[tokens]
        class_starts = self._cumulative[network.class_bounds]
        noise_classes = self._classes.find(self._random.random(shape))
        cdf_values = class_starts[classes] + network.class_unigram[
            classes
        ] * self._random.random(shape)
        noise_tokens = self._symbols.find(cdf_values)
        vocab_size = len(network.unigram)
        return np.vstack(
            (vocab_size + classes, tokens, vocab_size + noise_classes, noise_tokens)
        )

    def _step(self, histories: np.ndarray, candidates: np.ndarray) -> None:
        weights = self.network.weights
        matrices = self.network.position_matrices
        inputs = self.network.inputs(histories)
        vectors = weights.take(candidates, axis=0)
        predicted = inputs @ matrices
        errors = sigmoid(
            np.einsum("ktd,td->kt", vectors, predicted) - math.log(self._noise)
        )
        errors[:2] -= 1
        grad_predicted = np.einsum("ktd,kt->td", vectors, errors)
        self._descend(candidates, np.einsum("kt,td->ktd", errors, predicted))
        self._descend(histories, grad_predicted @ matrices.T)
        self._descend(
            np.arange(-len(matrices), 0), inputs.T @ grad_predicted / len(inputs)
        )

    def _descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        rows, gradients = rows.ravel(), gradients.reshape(rows.size, -1)
        np.add.at(self._squares, rows, np.einsum("nd,nd->n", gradients, gradients))
        updates = np.einsum(
            "nd,n->nd", gradients, -self._rate / np.sqrt(self._squares[rows])
        )
        for weights, deltas in zip(
            self._pair_columns, updates.view(np.complex64).T, strict=True
        ):
            np.add.at(weights, rows, deltas)
