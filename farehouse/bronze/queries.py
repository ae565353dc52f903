"""Bronze jobs and profiling queries that run on a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze import profile
from farehouse.bronze.probe import probe_bronze
from farehouse.bronze.schema import WIDE_SCHEMA
from farehouse.lake import Lake
from farehouse.sources.datasets import TYPED_TRIP_TABLES, read_dataset, read_datasets
from farehouse.sources.monthly_folders import FILE_MONTH


def bronze_union_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw trips across all source schemas, using raw column names and widened types."""
    return WIDE_SCHEMA.unite(
        read_datasets(spark, data_dir, *TYPED_TRIP_TABLES), keep=[FILE_MONTH]
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's added, removed or retyped columns relative to the earliest month."""
    return profile.drift_from_first_month(
        read_datasets(spark, data_dir, *TYPED_TRIP_TABLES)
    )


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null statistics of each column in each monthly file."""
    return profile.null_profile(read_datasets(spark, data_dir, *TYPED_TRIP_TABLES))


def numeric_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean and stddev of the key numeric columns in each monthly file."""
    return profile.numeric_profile(read_datasets(spark, data_dir, *TYPED_TRIP_TABLES))


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor, rate, payment and flag codes per month, marking those not seen before."""
    return profile.code_frequencies(read_dataset(spark, data_dir, "trips_raw"))
