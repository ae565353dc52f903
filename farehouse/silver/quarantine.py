"""Quarantine raw trips that fail the cleaning rules, recording why each row was rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from farehouse.errors import require_equal
from farehouse.silver.schema import TRIP_SCHEMA
from farehouse.silver.transform import CLEANING_RULES, with_validation_columns
from farehouse.sources.table import Table


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rejected rows, unchanged, with their first failed rule and all failed rules."""
    validation_columns = {
        "_rejected": CLEANING_RULES.fails(),
        "first_rule": CLEANING_RULES.first_failure(),
        "failed_rules": CLEANING_RULES.all_failures(),
    }
    return (
        with_validation_columns(raw_df, validation_columns)
        .filter("_rejected")
        .drop("_rejected")
    )


def write_quarantine(quarantine: Table, raw_df: DataFrame) -> None:
    """Overwrite the quarantine with the rejected rows of `raw_df`, if the row counts reconcile."""

    def check_row_counts(written_df: DataFrame) -> None:
        counts = count("*"), count_if(CLEANING_RULES.passes())
        total_count, valid_count = TRIP_SCHEMA.conform(raw_df).agg(*counts).first()
        require_equal(
            "Kept and quarantined rows", valid_count + written_df.count(), total_count
        )

    quarantine.overwrite(get_rejected_rows(raw_df), check=check_row_counts)
