"""Score texts with a log-bilinear language model trained on the full corpus.

Texts are split on whitespace with A-Z lowercased, and each gets one end token. Tokens are identified
by 64-bit hashes. Every sufficiently frequent token has its own symbol, so the network grows with the
corpus. Rarer tokens share one symbol and split its probability in proportion to their smoothed
counts, so the model is normalised over the training vocabulary plus one unknown token.

The vocabulary counts stay in a DataFrame. Only counts above a fixed fraction of all tokens are
broadcast, which bounds their number; the rest are looked up with a salted join.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from farehouse.functions.numbers import sum_or_zero
from farehouse.llm.arrays import lengths_to_offsets, to_list_array
from farehouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from farehouse.llm.tasks import Arrays, map_blocks
from farehouse.llm.words import NON_SPACE, Words
from farehouse.operators.joins import left_join_salted
from farehouse.scratch import stored_copy
from farehouse.session import changed_setting

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.5

_END_TOKEN = 0
_UNKNOWN_SYMBOL = 0
_TOKEN_COUNT_BATCH_SIZE = 2**22

# Embeddings are shuffled in pages of this many rows. Each record packs one page's used rows.
_PAGE_ROWS = 2**12
_PAGE_SCHEMA = "page long, vectors binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Tokens seen at least `min_count` times get their own embeddings, and at most `listed_tokens`
    token counts are broadcast. The corpus is hash-partitioned into `slices`. Each task trains on
    its partition of a slice, and the resulting networks are averaged before the next slice.
    """

    context: int = 3
    width: int = 16
    min_count: int = 5
    listed_tokens: int = 2**22
    slices: int = 3
    noise_samples: int = 2
    batch_tokens: int = 1024
    learning_rate: float = 0.3


@dataclass(frozen=True)
class FrequentTokens:
    """The vocabulary broadcast to every task, sorted by descending frequency.

    The first `symbols` tokens have embeddings, and the first `len(counts)` have a broadcast count.
    """

    tokens: pd.Index
    counts: np.ndarray
    symbols: int

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's vocabulary index, or -1 if it is absent."""
        return self.tokens.get_indexer(tokens)

    def symbols_at(self, indices: np.ndarray) -> np.ndarray:
        """Map vocabulary indices to the network's symbols."""
        return np.where(
            (indices >= 0) & (indices < self.symbols), indices + 1, _UNKNOWN_SYMBOL
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a materialized (token, count) table of all training tokens."""

    counts: DataFrame
    train_tokens: int
    smoothed_total: float
    frequent: FrequentTokens
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig | None = None
    ) -> "LanguageModel":
        """Count tokens, then train on every token of every row. Duplicate rows each count.

        With empty input the model has only the unknown token, with probability 1.
        """
        config = config or TrainingConfig()
        partial_counts = map_blocks(docs, _count_tokens, "token long, count long")
        counts = stored_copy(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts.agg(sum_or_zero("count"), count("*")).first()
        total = n_tokens + SMOOTHING * (n_distinct + 1)

        vocab, symbol_counts = _select_frequent_tokens(counts, n_tokens, config)
        smoothed_counts = symbol_counts + SMOOTHING
        unigram = (
            np.concatenate(([total - smoothed_counts.sum()], smoothed_counts)) / total
        )
        network = LogBilinear.untrained(unigram, config.context, config.width)
        # A slice is smaller than the corpus, so it needs fewer network replicas.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_cores, docs.rdd.getNumPartitions() // max(config.slices, 1))
        for round_index in range(config.slices):
            slice_docs = docs.where(
                pmod(xxhash64("doc_id"), lit(config.slices)) == round_index
            )
            network = _train_round(
                network, slice_docs.coalesce(n_tasks), vocab, config, round_index
            )
        return cls(counts, n_tokens, total, vocab, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole
        text under the model, and `base_score` is the smoothed unigram baseline. A null or empty
        text is a single end token. Duplicate rows and rows with a null id are scored like any
        other. Empty input gives empty output, and other columns are ignored.
        """
        with_row_ids = self._scored_in_task(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = stored_copy(with_row_ids)
        # A token that was rare or absent in training may still be a hot key here, so salt the join.
        unlisted_tokens = partial_scores.select(
            "row", explode("unlisted").alias("token")
        )
        matched_tokens = left_join_salted(unlisted_tokens, self.counts, "token").dropna(
            subset="count"
        )
        corrections = matched_tokens.groupBy("row").agg(
            count("*").alias("n_found"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("raised_by"),
        )
        score_delta = coalesce("raised_by", lit(0.0))
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_found", lit(0))).alias("n_known"),
            (col("base_score") + score_delta).alias("base_score"),
            (col("score") + score_delta).alias("score"),
        )

    def _scored_in_task(self, docs: DataFrame) -> DataFrame:
        """Compute both scores map-side, treating every `unlisted` token as unknown."""
        broadcast = _broadcast_model(docs, self.frequent, self.network)
        total = self.smoothed_total

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            vocab, network = broadcast.value
            base_log_probs = np.log10((np.append(vocab.counts, 0) + SMOOTHING) / total)
            unigram_log_probs = np.log(network.unigram)
            for batch in batches:
                tokens, lengths = _tokenize(batch["text"])
                indices = vocab.places(tokens)
                starts = lengths_to_offsets(lengths)[:-1]
                symbols = vocab.symbols_at(indices)
                indices[indices >= len(vocab.counts)] = -1
                log_ratios = (
                    network.log_probabilities(symbols, lengths)
                    - unigram_log_probs[symbols]
                )
                base_scores = np.add.reduceat(base_log_probs[indices], starts)
                n_listed = np.add.reduceat(indices >= 0, starts)
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_listed": n_listed,
                    "base_score": base_scores,
                    "score": base_scores
                    + np.add.reduceat(log_ratios, starts) / math.log(10),
                    "unlisted": to_list_array(tokens[indices < 0], lengths - n_listed),
                }

        score_fields = "n_tokens long, n_listed long, base_score double, score double"
        return map_blocks(
            docs, score_batches, f"doc_id long, {score_fields}, unlisted array<long>"
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words = Words.split(texts, NON_SPACE)
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    def count_values(arrays: list[np.ndarray]) -> Arrays:
        tokens, counts = np.unique(np.concatenate(arrays), return_counts=True)
        return {"token": tokens, "count": counts}

    buffer = []
    for batch in batches:
        buffer.append(_tokenize(batch["text"])[0])
        if sum(map(len, buffer)) >= _TOKEN_COUNT_BATCH_SIZE:
            yield count_values(buffer)
            buffer = []
    if buffer:
        yield count_values(buffer)


def _select_frequent_tokens(
    counts: DataFrame, n_tokens: int, config: TrainingConfig
) -> tuple[FrequentTokens, np.ndarray]:
    """Collect the vocabulary to broadcast and the counts of the tokens that get embeddings."""
    min_listed_count = n_tokens / config.listed_tokens
    top_counts = counts.where(
        col("count") >= min(min_listed_count, config.min_count)
    ).toArrow()
    top_counts = top_counts.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = pd.Index(np.asarray(top_counts["token"]))
    frequencies = np.asarray(top_counts["count"])
    n_symbols = int((frequencies >= config.min_count).sum())
    vocab = FrequentTokens(
        tokens, frequencies[frequencies >= min_listed_count], n_symbols
    )
    return vocab, frequencies[:n_symbols]


def _broadcast_model(
    docs: DataFrame, vocab: FrequentTokens, network: LogBilinear
) -> Broadcast:
    """Broadcast the model so that it is deserialized once per worker rather than once per task."""
    return docs.sparkSession.sparkContext.broadcast((vocab, network))


def _train_round(
    network: LogBilinear,
    docs: DataFrame,
    vocab: FrequentTokens,
    config: TrainingConfig,
    round_index: int,
) -> LogBilinear:
    """Train one replica per task, then average each embedding weighted by its usage counts."""
    rate = config.learning_rate / (1 + round_index)
    broadcast = _broadcast_model(docs, vocab, network)
    page_dtype = np.dtype(
        [("row", "<u2"), ("uses", "<f4"), ("vector", "<f4", config.width)]
    )

    def serialize_page(
        page_id: int, usage_counts: np.ndarray, vectors: np.ndarray
    ) -> Arrays:
        rows = np.flatnonzero(usage_counts)
        records = np.rec.fromarrays(
            [rows, usage_counts[rows], vectors[rows]], dtype=page_dtype
        )
        return {"page": [page_id], "vectors": [records.tobytes()]}

    def deserialize_pages(
        pages: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for page_id, payload in zip(pages["page"], pages["vectors"], strict=True):
            yield page_id.as_py(), np.frombuffer(payload.as_py(), page_dtype)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        task_vocab, task_network = broadcast.value
        seed = TaskContext.get().partitionId() * config.slices + round_index
        trainer = NoiseContrastiveTrainer(
            task_network, rate, config.noise_samples, config.batch_tokens, seed
        )
        for batch in batches:
            tokens, lengths = _tokenize(batch["text"])
            trainer.learn(task_vocab.symbols_at(task_vocab.places(tokens)), lengths)
        for page_id in np.unique(np.flatnonzero(trainer.uses) // _PAGE_ROWS).tolist():
            rows = slice(page_id * _PAGE_ROWS, (page_id + 1) * _PAGE_ROWS)
            yield serialize_page(
                page_id, trainer.uses[rows], trainer.network.weights[rows]
            )

    def average_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usage_by_page = defaultdict(lambda: np.zeros(_PAGE_ROWS))
        sums = defaultdict(lambda: np.zeros((_PAGE_ROWS, config.width)))
        for batch in batches:
            for page_id, page in deserialize_pages(batch):
                usage_by_page[page_id][page["row"]] += page["uses"]
                sums[page_id][page["row"]] += (
                    page["uses"][:, None].astype(float) * page["vector"]
                )
        for page_id, usage_counts in usage_by_page.items():
            means = sums[page_id] / np.maximum(usage_counts, 1)[:, None]
            yield pa.record_batch(serialize_page(page_id, usage_counts, means))

    replica_pages = map_blocks(docs, train_partition, _PAGE_SCHEMA).repartition("page")
    try:
        with changed_setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            averaged_pages = replica_pages.mapInArrow(
                average_pages, _PAGE_SCHEMA
            ).toArrow()
    finally:
        broadcast.destroy()
    weights = network.weights.copy()
    for page_id, page in deserialize_pages(averaged_pages):
        weights[page_id * _PAGE_ROWS :][page["row"]] = page["vector"]
    return replace(network, weights=weights)
