"""Detect trip key collisions and deduplicate trips by key.

Rows are reduced map-side first, so a hot key shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from farehouse.operators.key_filter import find_duplicate_candidates
from farehouse.operators.ranking import first_per_key
from farehouse.silver.schema import KEY_COLUMNS, TRIP_COLUMNS, UPDATE_VERSION
from farehouse.silver.transform import row_id


def key_collisions(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per duplicate key: a 'repeat' if its trips are identical, else a 'conflict'.

    Duplicate keys are rare, so a first pass counts key hashes, and only trips with a duplicate
    hash are compared column by column.
    """
    variants_df = (
        find_duplicate_candidates(cleaned_df, KEY_COLUMNS)
        .groupBy(*TRIP_COLUMNS)
        .count()
    )
    key_stats_df = variants_df.groupBy(*KEY_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("variant_count"),
        F.min("tip_amount").alias("min_tip"),
        F.max("tip_amount").alias("max_tip"),
    )
    kind = when(col("variant_count") == 1, "repeat").otherwise("conflict")
    duplicates_df = key_stats_df.filter(col("row_count") > 1)
    return duplicates_df.select(row_id().alias("row_id"), "*", kind.alias("kind"))


def deduplicate_by_key(cleaned_df: DataFrame) -> DataFrame:
    """Keep the minimum row per key, comparing columns left to right with nulls first.

    The result is deterministic regardless of input order. `row_count` is the number of input rows
    with that key.
    """
    value_columns = [name for name in cleaned_df.columns if name not in KEY_COLUMNS]
    deduplicated_df = cleaned_df.groupBy(*KEY_COLUMNS).agg(
        F.min(struct(*value_columns)).alias("lowest"), count("*").alias("row_count")
    )
    return deduplicated_df.select("*", "lowest.*").select(
        *cleaned_df.columns, "row_count"
    )


def latest_per_key(cleaned_updates_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest update for each combination of trip key and `extra_keys`."""
    latest_first = [desc(name) for name in UPDATE_VERSION]
    return first_per_key(cleaned_updates_df, [*KEY_COLUMNS, *extra_keys], latest_first)
