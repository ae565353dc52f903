"""Entry points that run the data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.gold.jobs import PUBLISHED_MARTS, build_gold
from farehouse.quality import changes, distributions, feeds
from farehouse.quality.reconciliation import reconcile
from farehouse.silver.queries import lake_with_silver, silver_trips
from farehouse.silver.schema import TRIP_SCHEMA
from farehouse.sources.datasets import read_dataset
from farehouse.sources.monthly_folders import FILE_MONTH


def _read_conformed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TRIP_SCHEMA.conform(
        read_dataset(spark, data_dir, "trips_raw"), keep=[FILE_MONTH]
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and the marts, then reconcile their trip counts and fares with bronze."""
    lake = lake_with_silver(spark, data_dir)
    build_gold(lake, PUBLISHED_MARTS)
    return reconcile(lake, _read_conformed_trips(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving, future-dated and corrupt-year trip counts for each monthly file."""
    return feeds.timeliness_by_file(_read_conformed_trips(spark, data_dir))


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly validity rate, null passenger counts, negative fares and duplicates by vendor."""
    return feeds.vendor_scorecard(_read_conformed_trips(spark, data_dir))


def charge_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed totals with the sum of their charges, by month and vendor."""
    return feeds.summarize_total_discrepancies(_read_conformed_trips(spark, data_dir))


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative-fare reversals, the trips they cancel and the revenue overstated in silver."""
    return feeds.match_reversals(_read_conformed_trips(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check trip zone IDs against the lookup table, flagging missing, unlisted and unused IDs."""
    zones = read_dataset(spark, data_dir, "trip_zones")
    return feeds.zone_usage(_read_conformed_trips(spark, data_dir), zones)


def daily_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per vendor, flagging days with missing data or low volume."""
    return feeds.volume_gaps(silver_trips(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fare, distance and duration outliers in the cleaned trips per pickup zone."""
    return distributions.outliers_by_zone(silver_trips(spark, data_dir))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in fares, distances, durations and tips against the January baseline."""
    return distributions.monthly_drift(silver_trips(spark, data_dir))


def bad_year_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of corrupt-year trips on the hourly and location marts."""
    return distributions.corrupt_year_impact(silver_trips(spark, data_dir))


def clamped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and negative tips and totals that cleaning sets to 0, and sum the adjustments."""
    return changes.summarize_clamped_amounts(_read_conformed_trips(spark, data_dir))


def merge_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver values that merging the updates would change, fill or clear, per column."""
    updates = read_dataset(spark, data_dir, "trip_updates")
    return changes.overwritten_values(silver_trips(spark, data_dir), updates)
