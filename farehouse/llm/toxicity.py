"""Toxicity scoring with a weighted lexicon that fuzzy-matches terms and down-weights quotations.

A cue is a (term, edit distance) pair. Each cue in a text independently makes it toxic with a
probability equal to the cue's weight times its highest context weight. The score is the probability
that at least one cue does (noisy-OR), so benign text around an insult does not dilute it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log

from farehouse.functions.numbers import sum_or_zero
from farehouse.llm.arrays import from_list_array, parent_indices, to_list_array
from farehouse.llm.labels import labelled_sample
from farehouse.llm.levenshtein import MAX_EDITS
from farehouse.llm.mentions import find_mentions, tokenize_normalized
from farehouse.llm.tasks import Arrays, map_blocks, with_text_fields
from farehouse.scratch import temporary_copy

# Default multipliers of a term's weight at edit distances 0, 1 and 2, before fitting on labels.
EDIT_DISTANCE_WEIGHTS = np.array([1.0, 0.5, 0.25])

# Each distinct word is looked up once per block, so larger blocks mean fewer lookups.
_BLOCK_BYTES = 4 * 2**20

# Minimum log-likelihood ratio for a candidate term, and minimum fitted weight to retain it.
_MIN_EVIDENCE = 6.0
_MIN_WEIGHT = 0.1

_FITTING_STEPS = 200
_PRIOR_DOCUMENTS = 1.0

# Maximum cue occurrences collected to the driver for fitting. Above this, executors compute the
# same sums.
_CUES_IN_MEMORY = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with a weight per term and edit distance, and a base rate for texts with no match.

    Words in `harmless` are excluded from fuzzy matching, e.g. so "closer" does not match "loser".
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    harmless: frozenset[str] = frozenset()
    base_rate: float = 0.0
    threshold: float = 0.3

    @classmethod
    def from_lexicon(
        cls, weights: Mapping[str, float], harmless: frozenset[str] = frozenset()
    ) -> "ToxicityModel":
        """Build a model from a mapping of single words to weights between 0 and 1."""
        terms = tuple(term.lower() for term in weights)
        return cls(
            terms, np.outer(list(weights.values()), EDIT_DISTANCE_WEIGHTS), harmless
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "toxic",
        sample_rows: int = 50_000,
    ) -> "ToxicityModel":
        """Learn terms and their weights from at most `sample_rows` documents.

        The sample is deduplicated by text and label. Words that are far more common in toxic texts
        become candidates, those that add no signal beyond the others are pruned, and misspelling
        weights are then fitted for the rest. With no toxic examples, the lexicon is empty.
        """
        labelled_df = labelled_sample(docs, labels, label, sample_rows)
        deduplicated_df = labelled_df.groupBy("label", "text").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        with temporary_copy(deduplicated_df) as sample_df:
            candidate_model = cls.from_lexicon(
                dict.fromkeys(_find_candidate_toxic_words(sample_df), 0.0)
            )
            exact_model = candidate_model._weighed(sample_df, max_edits=0)
            lexicon = zip(exact_model.terms, exact_model.weights[:, 0], strict=True)
            model = cls.from_lexicon(
                {term: w for term, w in lexicon if w >= _MIN_WEIGHT}
            )
            benign_words = _find_benign_words(model.mentions(sample_df), sample_df)
            return replace(model, harmless=benign_words)._weighed(sample_df)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the toxicity probability) and `predicted` (1 at or above the threshold).

        Scoring uses the full text and no other column; null or empty text gets the base rate. All
        rows are preserved, so duplicates get the same score and empty input gives empty output.
        Existing columns with the same names are overwritten.
        """
        schema = "score double, predicted int"
        return with_text_fields(docs, self._score_block, schema, _BLOCK_BYTES)

    def mentions(self, docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
        """Return the matched `term`, `edits` and max `context` weight per `doc_id` and `word`."""

        def extract_mentions(blocks: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            terms = pa.array(self.terms, pa.string())
            for block in blocks:
                matches = find_mentions(
                    block["text"], self.terms, self.harmless, max_edits
                )
                resolved = {
                    "doc_id": block["doc_id"].take(matches.text),
                    "term": terms.take(matches.term),
                }
                yield matches._asdict() | resolved

        schema = "doc_id long, word string, term string, edits long, context double"
        mentions_df = map_blocks(docs, extract_mentions, schema, _BLOCK_BYTES)
        return mentions_df.groupBy(*mentions_df.columns[:-1]).agg(
            F.max("context").alias("context")
        )

    def _score_block(self, texts: pa.Array) -> Arrays:
        matches = find_mentions(texts, self.terms, self.harmless)
        text_idx, cue, context = _max_weight_per_cue(
            matches.text, matches.term, matches.edits, matches.context
        )
        p_benign = np.full(len(texts), 1 - self.base_rate)
        np.multiply.at(p_benign, text_idx, 1 - self.weights.ravel()[cue] * context)
        scores = 1 - p_benign
        return {
            "score": scores,
            "predicted": (scores >= self.threshold).astype(np.int32),
        }

    def _weighed(
        self, sample_df: DataFrame, max_edits: int = MAX_EDITS
    ) -> "ToxicityModel":
        """Fit weights and base rate by expectation maximisation, with current weights as the prior.

        A toxic label is attributed to a cue only to the extent that other cues do not explain it.
        """

        def extract_cues(texts: pa.Array) -> Arrays:
            matches = find_mentions(texts, self.terms, self.harmless, max_edits)
            text_idx, cue, context = _max_weight_per_cue(
                matches.text, matches.term, matches.edits, matches.context
            )
            lengths = np.bincount(text_idx, minlength=len(texts))
            return {
                "cues": to_list_array(cue, lengths),
                "contexts": to_list_array(context, lengths),
            }

        schema = "cues array<long>, contexts array<double>"
        prior = self.weights.ravel()
        cues_df = with_text_fields(sample_df, extract_cues, schema, _BLOCK_BYTES)
        with temporary_copy(cues_df.select("label", "cues", "contexts")) as train_df:
            occurrences_df = train_df.select(
                explode("cues").alias("cue"), lit(1.0).alias("amount")
            )
            cue_counts = _sum_by_cue(occurrences_df, len(prior))
            if cue_counts.sum() <= _CUES_IN_MEMORY:
                run_e_step = partial(
                    _expected_counts, train_df.toArrow().combine_chunks()
                )
            else:
                run_e_step = partial(_expected_counts_distributed, train_df)
            weights, base_rate, n_texts = (
                np.full(len(prior), 0.5),
                0.01,
                train_df.count(),
            )
            for _ in range(_FITTING_STEPS):
                expected = run_e_step(weights, base_rate)
                weights = (expected[:-1] + _PRIOR_DOCUMENTS * prior) / (
                    cue_counts + _PRIOR_DOCUMENTS
                )
                base_rate = (expected[-1] + 0.01) / (n_texts + 1)
        return replace(
            self, weights=weights.reshape(self.weights.shape), base_rate=base_rate
        )


def _expected_counts(
    texts: pa.Table | pa.RecordBatch, weights: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the expected number of texts in which each cue is abusive (the E-step).

    The last element is the expected count for the base rate.
    """
    (cue, lengths), (context, _) = from_list_array(texts["cues"]), from_list_array(
        texts["contexts"]
    )
    text_idx = parent_indices(lengths)
    is_toxic = np.asarray(texts["label"]) == 1
    p_inactive = 1 - weights[cue] * context
    p_benign = np.full(len(is_toxic), 1 - base_rate)
    np.multiply.at(p_benign, text_idx, p_inactive)
    p_benign_if_abusive = p_benign[text_idx] / p_inactive * (1 - context)
    ratio = np.where(
        is_toxic[text_idx],
        (1 - p_benign_if_abusive) / (1 - p_benign[text_idx]),
        (1 - context) / p_inactive,
    )
    abusive_counts = np.bincount(cue, weights[cue] * ratio, len(weights))
    return np.append(abusive_counts, (base_rate / (1 - p_benign[is_toxic])).sum())


def _expected_counts_distributed(
    texts: DataFrame, weights: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute `_expected_counts` per batch on the executors and sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(weights) + 1)
        for batch in batches:
            expected += _expected_counts(batch, weights, base_rate)
        cues = np.flatnonzero(expected)
        yield pa.record_batch({"cue": cues, "amount": expected[cues]})

    return _sum_by_cue(
        texts.mapInArrow(sum_partition, "cue long, amount double"), len(weights) + 1
    )


def _sum_by_cue(amounts_df: DataFrame, n_cues: int) -> np.ndarray:
    sums = amounts_df.groupBy("cue").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(np.asarray(sums["cue"]), np.asarray(sums["amount"]), n_cues)


def _max_weight_per_cue(
    text: np.ndarray, term: np.ndarray, edits: np.ndarray, context: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (text, cue) pairs, keeping the highest context weight."""
    cue = term * (MAX_EDITS + 1) + edits
    order = np.lexsort((-context, cue, text))
    is_first = (np.diff(text[order], prepend=-1) != 0) | (
        np.diff(cue[order], prepend=-1) != 0
    )
    return text[order[is_first]], cue[order[is_first]], context[order[is_first]]


def _find_candidate_toxic_words(sample_df: DataFrame) -> list[str]:
    """Return words that occur mostly in toxic documents, ranked by log-likelihood ratio."""
    n_toxic, n_docs = sample_df.agg(sum_or_zero("label"), count("*")).first()
    prior = (n_toxic + 1) / (n_docs + 2)

    def count_docs_for_label(label: int) -> DataFrame:
        label_df = sample_df.where(col("label") == label)
        counts_df = map_blocks(
            label_df, _count_documents, "word string, docs long", _BLOCK_BYTES
        )
        return counts_df.withColumn("toxic", col("docs") * label)

    totals_df = (
        count_docs_for_label(0)
        .union(count_docs_for_label(1))
        .groupBy("word")
        .sum("docs", "toxic")
    )
    doc_freq = col("sum(docs)")
    toxic_freq = col("sum(toxic)")
    toxic_rate = (toxic_freq + prior) / (doc_freq + 1)
    llr = toxic_freq * log(toxic_rate / prior) + (doc_freq - toxic_freq) * log(
        (1 - toxic_rate) / (1 - prior)
    )
    candidates_df = totals_df.where(
        (2 * toxic_freq > doc_freq) & (toxic_rate > prior) & (llr >= _MIN_EVIDENCE)
    )
    return [row.word for row in candidates_df.orderBy(llr.desc(), "word").collect()]


def _count_documents(blocks: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for block in blocks:
        words = tokenize_normalized(block["text"])
        encoded = words.strings().dictionary_encode()
        word_doc_pairs = pd.unique(
            np.asarray(encoded.indices, dtype=np.int64) * len(block) + words.owners
        )
        yield {
            "word": encoded.dictionary,
            "docs": np.bincount(word_doc_pairs // len(block)),
        }


def _find_benign_words(mentions_df: DataFrame, sample_df: DataFrame) -> frozenset[str]:
    """Return fuzzy-matched words that occur in multiple documents and mostly in non-toxic texts.

    Duplicates count towards the document minimum, but only once in the majority vote on the label.
    """
    fuzzy_matches_df = mentions_df.where(col("edits") > 0).join(
        sample_df.drop("text"), "doc_id"
    )
    is_benign = (F.sum("copies") > 1) & (2 * F.sum("label") < count("*"))
    benign_df = (
        fuzzy_matches_df.groupBy("word")
        .agg(is_benign.alias("harmless"))
        .where("harmless")
    )
    return frozenset(row.word for row in benign_df.collect())
