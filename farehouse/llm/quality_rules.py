"""Quality filtering with two fixed rules followed by boosted trees with monotonic constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm import statistics
from farehouse.llm.boosting import BoostingConfig, Forest
from farehouse.llm.labels import labelled_sample
from farehouse.llm.tasks import Arrays, filter_by_text, with_text_fields

# Increasing a feature marked -1 never raises the score, and increasing one marked 1 never lowers
# it. This makes the trees behave like rules even on out-of-distribution texts.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "upper_case_share": -1,
    "punctuation_share": -1,
    "top_word_share": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "single_use_share": 1,
    "closed_line_share": 1,
}

SHALLOW_EXACT_TREES = BoostingConfig(trees=30, depth=3, bins=None, learning_rate=0.3)

_SCHEMA = (
    f"{statistics.COUNTS_SCHEMA}, base_failed boolean, kept boolean, rule_score double"
)


@dataclass(frozen=True)
class QualityRules:
    """A fitted tree ensemble and the thresholds that a text must meet to pass the filter."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        label: str = "quality",
        sample_rows: int = 20_000,
        directions: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
        boosting: BoostingConfig = SHALLOW_EXACT_TREES,
    ) -> "QualityRules":
        """Train on at most `sample_rows` labelled documents; label 1 means high quality.

        With no labelled documents, the trees accept every text and only the fixed rules reject.
        """
        if unknown_features := directions.keys() - set(statistics.FEATURES):
            raise ValueError(
                f"No such statistics: {', '.join(sorted(unknown_features))}."
            )
        training_data = statistics.collect_labelled_features(
            labelled_sample(docs_df, labels_df, label, sample_rows)
        )
        constraints = [directions.get(name, 0) for name in statistics.FEATURES]
        return cls(boosting.fit(*training_data, constraints))

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Add the `statistics.COUNTS` of each full text, `base_failed`, `kept` and `rule_score`.

        `base_failed` flags texts with too few words or too many repeated words; the trees classify
        the rest. A null or empty text has no words and fails. All rows are preserved, so duplicates
        get identical results and empty input gives empty output. Existing columns with the same
        names are overwritten.
        """
        return with_text_fields(docs_df, self._judge_block, _SCHEMA)

    def filter(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, unchanged."""
        return filter_by_text(docs_df, lambda texts: self._judge_block(texts)["kept"])

    def _judge_block(self, texts: pa.Array) -> Arrays:
        stats = statistics.measure(texts)
        n_words = stats["n_words"]
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | is_repetitive
        scores = self.forest.probabilities(statistics.feature_matrix(stats))
        passed = ~base_failed & (scores >= self.min_score)
        return {
            **stats,
            "base_failed": base_failed,
            "kept": passed,
            "rule_score": scores,
        }
