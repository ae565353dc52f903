"""Silver jobs and checks that run on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from farehouse.defaults import PREVIEW_ROWS, SAMPLE_ROWS, SEED, TARGET_YEAR
from farehouse.lake import Lake
from farehouse.operators.frames import union_with_label
from farehouse.operators.sampling import hash_samples, random_sample
from farehouse.scratch import checkpoint_df, stored_copy
from farehouse.silver import exchange, keys, merge
from farehouse.silver.periods import picked_up_in, with_calendar_columns
from farehouse.silver.quarantine import write_quarantine
from farehouse.silver.schema import (
    DERIVED_COLUMNS,
    KEY_COLUMNS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from farehouse.silver.transform import (
    CLEANING_RULES,
    to_silver,
    valid_trips,
    with_features,
)
from farehouse.sources.datasets import (
    TEXT_TRIP_TABLE,
    TYPED_TRIP_TABLES,
    read_dataset,
    read_datasets,
)
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.table import Table

log = logging.getLogger(__name__)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the main raw table into silver rows without persisting them."""
    return to_silver(read_dataset(spark, data_dir, "trips_raw"))


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake whose silver table holds the valid trips of the main raw table."""
    lake = Lake.scratch(spark)
    lake.silver.overwrite(silver_trips(spark, data_dir), rebalance=False)
    return lake


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the typed raw tables to the silver schema and union them."""
    return TRIP_SCHEMA.unite(
        read_datasets(spark, data_dir, *TYPED_TRIP_TABLES), keep=[FILE_MONTH]
    )


def conform_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the month exported as text to the silver schema; unparseable values become null."""
    return TRIP_SCHEMA.conform(read_dataset(spark, data_dir, TEXT_TRIP_TABLE))


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, failed casts and truncated values per month and column."""
    raw_dfs = read_datasets(spark, data_dir, *TYPED_TRIP_TABLES, TEXT_TRIP_TABLE)
    return TRIP_SCHEMA.losses(raw_dfs, [FILE_MONTH])


def clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that each cleaning rule drops, in rule order."""
    return CLEANING_RULES.funnel(
        TRIP_SCHEMA.conform(read_dataset(spark, data_dir, "trips_raw"))
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected raw trips with their failed rules, and read the table back."""
    quarantine = Lake.scratch(spark).quarantine
    write_quarantine(quarantine, read_dataset(spark, data_dir, "trips_raw"))
    return quarantine.read()


def derive_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived columns for every raw trip, without cleaning."""
    conformed_df = TRIP_SCHEMA.conform(read_dataset(spark, data_dir, "trips_raw"))
    return with_calendar_columns(with_features(conformed_df)).select(
        "pickup_datetime",
        "dropoff_datetime",
        "fare_amount",
        "tip_amount",
        "trip_duration_minutes",
        "speed_mph",
        "tip_pct",
        "pickup_hour",
        "pickup_dayofweek",
        "pickup_month",
        "pickup_year",
        "is_airport_trip",
        "row_id",
    )


def silver_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries in order into a new silver table and return the merge log."""
    updates_df = read_dataset(spark, data_dir, "trip_updates")
    return merge.merge_deliveries(Lake.scratch(spark).silver, updates_df)


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per month the keys that merging the updates would insert, change or leave as is."""
    raw_df, updates_df = read_datasets(spark, data_dir, "trips_raw", "trip_updates")
    return merge.preview_merge(valid_trips(raw_df), updates_df)


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys among valid trips and classify them as exact repeats or conflicts."""
    return keys.key_collisions(valid_trips(read_dataset(spark, data_dir, "trips_raw")))


def silver_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver rows by key deterministically, adding each key's original row count."""
    deduplicated_df = keys.deduplicate_by_key(
        valid_trips(read_dataset(spark, data_dir, "trips_raw"))
    )
    return with_features(deduplicated_df).select(
        *TRIP_COLUMNS, *DERIVED_COLUMNS, "row_count"
    )


def sample_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two random samples of the target year's trips: one for scoring, one for a preview."""
    trips_df = (
        silver_trips(spark, data_dir)
        .filter(picked_up_in(TARGET_YEAR))
        .select(*KEY_COLUMNS)
    )
    total_count = trips_df.count()
    samples_by_size = {
        size: random_sample(trips_df, size, SEED, total_count)
        for size in (SAMPLE_ROWS, PREVIEW_ROWS)
    }
    samples_df = stored_copy(
        union_with_label("target_rows", samples_by_size).hint("rebalance")
    )
    actual_sizes = dict(samples_df.groupBy("target_rows").count().collect())
    log.info("Trips drawn out of %d, by target: %s", total_count, actual_sizes)
    return samples_df


def sample_by_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two samples of the target year's trips, deterministic across runs and clusters."""
    trips_df = silver_trips(spark, data_dir).filter(picked_up_in(TARGET_YEAR))
    return hash_samples(
        trips_df.select("row_id", *KEY_COLUMNS), "row_id", (SAMPLE_ROWS, PREVIEW_ROWS)
    )
