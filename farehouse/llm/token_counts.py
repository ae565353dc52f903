"""An exact histogram of sequence lengths for token budget analysis.

The corpus is encoded once and each task aggregates its documents into counts per length. Suffix
sums over the lengths then give totals, quantiles and the tokens truncated at any context limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from farehouse.functions.numbers import sum_or_zero
from farehouse.llm.ordering import with_running_totals
from farehouse.operators.frames import NamedColumns, aggregate_to_rows
from farehouse.scratch import stored_copy


@dataclass(frozen=True)
class LengthHistogram:
    """Materialised histogram bins with their suffix sums, plus corpus totals."""

    bins: DataFrame
    n_docs: int
    n_tokens: int

    @classmethod
    def of(cls, df: DataFrame) -> "LengthHistogram":
        """Build a histogram from the `n_tokens` column added by `PieceTokenizer.count`.

        Null lengths are treated as 0 and rows are not deduplicated. Empty input produces no bins
        and zero totals. Other columns are ignored.
        """
        length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
        counts_df = df.groupBy(length).agg(count("*").alias("n_docs"))
        bins_df = stored_copy(
            counts_df.withColumn("tokens", col("n_tokens") * col("n_docs"))
        )
        suffix_sum_cols = {"docs_at_least": "n_docs", "tokens_at_least": "tokens"}
        cumulative_df = with_running_totals(
            bins_df, [desc("n_tokens")], suffix_sum_cols
        ).drop("rank", "tokens")
        return cls(
            cumulative_df,
            *bins_df.agg(sum_or_zero("n_docs"), sum_or_zero("tokens")).first()
        )

    def table(self) -> DataFrame:
        """Return one row per distinct length, with its suffix sums and derived metrics.

        `share_at_most` is the fraction of documents that fit in a context of this length, and
        `truncated_tokens` is the total remaining after truncating all documents to it. Lowering the
        limit reduces that total by `docs_at_least` per token, down to the next length in the table.
        """
        excess_tokens = col("tokens_at_least") - col("n_tokens") * col("docs_at_least")
        return self.bins.select(
            "*",
            (self._docs_at_most() / max(self.n_docs, 1)).alias("share_at_most"),
            (self.n_tokens - excess_tokens).alias("truncated_tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the nearest-rank length quantile for each probability, or null if none exists."""

        def build_row(probability: float) -> NamedColumns:
            reaches_rank = self._docs_at_most() >= math.ceil(
                Fraction(str(probability)) * self.n_docs
            )
            min_length = F.min(when(reaches_rank, col("n_tokens")))
            return {"share": lit(float(probability)), "n_tokens": min_length}

        return aggregate_to_rows(self.bins, [], map(build_row, probabilities))

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Count the truncated documents and remaining tokens for each context limit."""

        def build_row(limit: int) -> NamedColumns:
            n_long_docs, long_doc_tokens = (
                coalesce(F.max(when(col("n_tokens") > limit, col(col_name))), lit(0))
                for col_name in ("docs_at_least", "tokens_at_least")
            )
            return {
                "context_limit": lit(limit).cast("long"),
                "docs_cut": n_long_docs,
                "truncated_tokens": self.n_tokens
                - long_doc_tokens
                + limit * n_long_docs,
            }

        return aggregate_to_rows(self.bins, [], map(build_row, limits))

    def _docs_at_most(self) -> Column:
        return self.n_docs - col("docs_at_least") + col("n_docs")
