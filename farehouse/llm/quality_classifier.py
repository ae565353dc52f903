"""A quality classifier using histogram gradient-boosted trees over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm import statistics
from farehouse.llm.boosting import BoostingConfig, Forest
from farehouse.llm.labels import labelled_sample
from farehouse.llm.tasks import Arrays, filter_by_text, with_text_fields

HISTOGRAM_TREES = BoostingConfig(trees=60, depth=5, bins=256, learning_rate=0.15)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted tree ensemble and the minimum score for classifying a text as high quality."""

    forest: Forest
    threshold: float = 0.3

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        label: str = "quality",
        sample_rows: int = 50_000,
        boosting: BoostingConfig = HISTOGRAM_TREES,
    ) -> "QualityClassifier":
        """Train on at most `sample_rows` labelled documents. With none, all texts score 0.5."""
        sample = labelled_sample(docs_df, labels_df, label, sample_rows)
        return cls(boosting.fit(*statistics.collect_labelled_features(sample)))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add `score` (probability of high quality) and `predicted` (1 at or above the threshold).

        Scores depend only on the full text; null is treated as an empty string. All rows are
        preserved, so duplicates get identical scores and empty input gives empty output. Existing
        columns with the same names are overwritten.
        """

        def score_block(texts: pa.Array) -> Arrays:
            scores = self._scores(texts)
            return {
                "score": scores,
                "predicted": (scores >= self.threshold).astype(np.int32),
            }

        return with_text_fields(docs_df, score_block, "score double, predicted int")

    def filter(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that `score` classifies as high quality, unchanged."""
        return filter_by_text(
            docs_df, lambda texts: self._scores(texts) >= self.threshold
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return self.forest.probabilities(
            statistics.feature_matrix(statistics.measure(texts))
        )
