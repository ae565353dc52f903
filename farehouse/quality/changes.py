"""Audits of values modified by the pipeline during cleaning and merging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from farehouse.functions.numbers import to_hundredths, sum_or_zero
from farehouse.operators.frames import NamedColumns, aggregate_to_rows
from farehouse.operators.joins import inner_join_size_aware
from farehouse.scratch import stored_copy
from farehouse.silver.keys import latest_per_key
from farehouse.silver.schema import UPDATE_VERSION, VALUE_COLUMNS
from farehouse.silver.transform import (
    CLEANING_RULES,
    NON_NEGATIVE_COLUMNS,
    row_id,
    valid_trips,
)
from farehouse.sources.monthly_folders import FILE_MONTH


def summarize_clamped_amounts(conformed: DataFrame) -> DataFrame:
    """Count the tips and totals of valid trips clamped to 0, and sum the adjustments, per file.

    Reads the uncleaned rows because clamped values are indistinguishable from real zeros in silver.
    """

    def build_column_metrics(name: str) -> NamedColumns:
        adjustment_cents = when(col(name) < 0, -to_hundredths(name))
        return {
            "column_name": lit(name),
            "valid_trips": count("*"),
            "null_rows": count_if(isnull(name)),
            "negative_rows": count(adjustment_cents),
            "amount_added": sum_or_zero(adjustment_cents) / 100,
        }

    valid_df = conformed.filter(CLEANING_RULES.passes())
    return aggregate_to_rows(
        valid_df, [FILE_MONTH], map(build_column_metrics, NON_NEGATIVE_COLUMNS)
    )


def overwritten_values(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the silver values that merging the updates would change, fill or clear, per column.

    An update replaces all of a trip's values, so a sparse update overwrites valid data with nulls
    (`cleared_rows`). `changed_rows` includes both `cleared_rows` and `filled_rows`.
    """
    latest_updates = latest_per_key(valid_trips(updates, keep=UPDATE_VERSION))
    packed_updates = latest_updates.select(
        row_id().alias("row_id"), struct(*VALUE_COLUMNS).alias("offer")
    )
    joined_df = inner_join_size_aware(silver, stored_copy(packed_updates), "row_id")

    def build_column_metrics(name: str) -> NamedColumns:
        old, new = col(name), col(f"offer.{name}")
        return {
            "column_name": lit(name),
            "matched_rows": count("*"),
            "changed_rows": count_if(~old.eqNullSafe(new)),
            "filled_rows": count_if(old.isNull() & new.isNotNull()),
            "cleared_rows": count_if(old.isNotNull() & new.isNull()),
        }

    return aggregate_to_rows(joined_df, [], map(build_column_metrics, VALUE_COLUMNS))
