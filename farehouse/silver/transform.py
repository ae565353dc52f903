"""Transform raw rows to silver: conform, clean and derive features. No step requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, greatest, hour, lit, month, struct

from farehouse.functions.digests import row_key
from farehouse.functions.numbers import normalize_negative_zero
from farehouse.functions.reuse import reused
from farehouse.functions.times import elapsed_seconds, utc_now_iso
from farehouse.functions.trips import airport_flag, speed_mph, tip_percentage
from farehouse.operators.frames import NamedColumns, alias_columns
from farehouse.operators.rules import Rule, RuleSet
from farehouse.silver.schema import KEY_COLUMNS, LOADED_AT, SILVER_COLUMNS, TRIP_SCHEMA

# Validation rules that a conformed row must pass to be a valid trip.
CLEANING_RULES = RuleSet(
    (
        Rule("pickup_known", "pickup_datetime IS NOT NULL"),
        Rule("dropoff_known", "dropoff_datetime IS NOT NULL"),
        Rule("fare_positive", "fare_amount > 0"),
        Rule("distance_positive", "trip_distance > 0"),
        Rule("passengers_known", "passenger_count IS NOT NULL"),
        Rule("passengers_in_range", "passenger_count BETWEEN 1 AND 8"),
        Rule("dropoff_after_pickup", "dropoff_datetime > pickup_datetime"),
    )
)

# Amount columns whose null or negative values are set to 0 in valid trips.
NON_NEGATIVE_COLUMNS = ("tip_amount", "total_amount")


def clean(conformed_df: DataFrame, rules: RuleSet = CLEANING_RULES) -> DataFrame:
    """Filter to valid trips and clamp tips and totals to at least 0. Does not deduplicate."""
    clamped_columns = {name: greatest(lit(0.0), name) for name in NON_NEGATIVE_COLUMNS}
    return conformed_df.filter(rules.passes()).withColumns(clamped_columns)


def trip_duration_seconds() -> Column:
    """Return the seconds elapsed between pickup and dropoff."""
    return elapsed_seconds("pickup_datetime", "dropoff_datetime")


def row_id() -> Column:
    """Return a hash of the row's key columns."""
    key_columns = {name: col(name) for name in KEY_COLUMNS}
    key_columns["fare_amount"] = normalize_negative_zero(key_columns["fare_amount"])
    return row_key(*key_columns.values())


def with_features(conformed_df: DataFrame) -> DataFrame:
    """Add the derived columns to cleaned or uncleaned rows. Spark prunes any that are unused."""
    return conformed_df.withColumns(_feature_columns())


@reused
def _feature_columns() -> dict[str, Column]:
    duration_minutes = trip_duration_seconds() / 60
    return {
        "trip_duration_minutes": duration_minutes,
        "speed_mph": speed_mph(col("trip_distance"), duration_minutes),
        "tip_pct": tip_percentage(col("tip_amount"), col("fare_amount")),
        "pickup_hour": hour("pickup_datetime"),
        "pickup_dayofweek": dayofweek("pickup_datetime"),
        "pickup_month": month("pickup_datetime"),
        "is_airport_trip": airport_flag(col("ratecode_id")),
        "row_id": row_id(),
    }


def finalize_silver(cleaned_df: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """Convert cleaned trips to silver rows. Any extra columns follow the 28 silver columns."""
    extra_columns = [name for name in cleaned_df.columns if name not in SILVER_COLUMNS]
    silver_df = with_features(cleaned_df).withColumn(
        LOADED_AT, lit(loaded_at or utc_now_iso())
    )
    return (
        silver_df.select(*SILVER_COLUMNS, *extra_columns)
        if extra_columns
        else silver_df
    )


def valid_trips(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform and clean raw rows of any source schema, retaining the raw columns in `keep`."""
    return clean(TRIP_SCHEMA.conform(raw_df, keep))


def to_silver(
    raw_df: DataFrame, keep: Sequence[str] = (), loaded_at: str | None = None
) -> DataFrame:
    """Transform raw rows of any source schema to silver, retaining the raw columns in `keep`."""
    return finalize_silver(valid_trips(raw_df, keep), loaded_at)


def with_validation_columns(
    raw_df: DataFrame, validation_columns: NamedColumns
) -> DataFrame:
    """Add validation columns computed from conformed values, leaving the raw columns unchanged."""
    conformed_df = TRIP_SCHEMA.conform(raw_df, keep=[struct("*").alias("raw")])
    return conformed_df.select("raw.*", *alias_columns(validation_columns))
