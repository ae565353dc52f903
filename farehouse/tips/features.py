"""Tip model features: trip-level columns, plus mart averages for the pickup hour and zone."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR, TARGET_YEAR
from farehouse.errors import MissingFeaturesError
from farehouse.gold import marts
from farehouse.gold.marts import HOURLY, LOCATION
from farehouse.lake import Lake
from farehouse.operators.frames import aggregate_grouping_sets, aggregate_to_rows
from farehouse.operators.joins import broadcast_if_small
from farehouse.scratch import checkpoint_df
from farehouse.silver.periods import picked_up_between, picked_up_in

LABEL = "tip_pct"
PREDICTION = "prediction"

# Features taken directly from silver trip columns.
TRIP_FEATURES = (
    "trip_distance",
    "fare_amount",
    "trip_duration_minutes",
    "speed_mph",
    "passenger_count",
    "pickup_hour",
    "pickup_dayofweek",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "ratecode_id",
    "vendor_id",
)

# Map the feature names that saved models expect to hourly and location mart columns.
# As a model feature, `is_airport_trip` is the zone's airport trip rate, not a boolean flag.
HOUR_FEATURES = {
    "g_avg_fare_hour": "avg_fare",
    "g_avg_tip_pct_hour": "avg_tip_pct",
    "g_avg_duration_hour": "avg_trip_duration_minutes",
    "g_avg_speed_hour": "avg_speed_mph",
}
ZONE_FEATURES = {
    "g_avg_fare_loc": "avg_fare",
    "g_avg_tip_pct_loc": "avg_tip_pct",
    "g_avg_duration_loc": "avg_trip_duration_minutes",
    "g_airport_rate_loc": "airport_trip_rate",
    "is_airport_trip": "airport_trip_rate",
}

FEATURES = (*TRIP_FEATURES, *HOUR_FEATURES, *ZONE_FEATURES)


def missing_features(
    expected: Sequence[str], supplied: Sequence[str] = FEATURES
) -> list[str]:
    """Return the expected features not in `supplied`. Matching is case and whitespace sensitive."""
    return [name for name in expected if name not in supplied]


def require_features(
    expected: Sequence[str], supplied: Sequence[str] = FEATURES
) -> None:
    """Raise MissingFeaturesError listing any expected features that are not supplied."""
    if missing := missing_features(expected, supplied):
        raise MissingFeaturesError(
            f"The model expects features that are absent: {missing}"
        )


@dataclass(frozen=True)
class Enricher:
    """Lookup tables holding the join keys and features of the hourly and location marts."""

    hours: DataFrame
    zones: DataFrame

    @classmethod
    def from_marts(
        cls, hourly_df: DataFrame, location_df: DataFrame, by_month: bool = False
    ) -> "Enricher":
        """Create an enricher from stored or checkpointed marts. Set `by_month` if keyed by month."""
        month_keys = ["pickup_month"] if by_month else []
        # A week has only 168 hours, but meters can report any zone ID, so check the location
        # mart's size before broadcasting it.
        return cls(
            broadcast(
                hourly_df.select(
                    *month_keys, *HOURLY.keys, *_alias_features(HOUR_FEATURES)
                )
            ),
            broadcast_if_small(
                location_df.select(
                    *month_keys, *LOCATION.keys, *_alias_features(ZONE_FEATURES)
                )
            ),
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> "Enricher":
        """Create an enricher from the marts written by the gold job."""
        return cls.from_marts(HOURLY.table(lake).read(), LOCATION.table(lake).read())

    @classmethod
    def from_trips(cls, silver_df: DataFrame) -> "Enricher":
        """Build both marts from only the given silver rows."""
        return cls.from_marts(
            *marts.build_marts_single_scan(silver_df, [HOURLY, LOCATION])
        )

    @classmethod
    def month_by_month(
        cls, silver_df: DataFrame, year: int, *, own_month: bool
    ) -> "Enricher":
        """Build point-in-time marts as of each month's end if `own_month`, otherwise its start."""
        hour_totals_df, zone_totals_df = running_totals(
            silver_df, year, own_month=own_month
        )
        hourly_df = HOURLY.from_totals(hour_totals_df, "pickup_month")
        return cls.from_marts(
            hourly_df,
            LOCATION.from_totals(zone_totals_df, "pickup_month"),
            by_month=True,
        )

    def feature_rows(self, silver_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each trip's `row_id`, label, features cast to double, and `keep` columns.

        Mart features are null when no mart row matches, e.g. for an unknown pickup zone.
        """
        feature_columns = (col(name).cast("double") for name in FEATURES)
        return self._joined(silver_df).select("row_id", LABEL, *feature_columns, *keep)

    def mark_known(self, silver_df: DataFrame, flag_col: str) -> DataFrame:
        """Flag trips with a match in both marts. The result is meant as input to `feature_rows`."""
        is_matched = isnotnull("g_avg_fare_hour") & isnotnull("g_avg_fare_loc")
        return (
            self._joined(silver_df)
            .withColumn(flag_col, is_matched)
            .drop(*HOUR_FEATURES, *ZONE_FEATURES)
        )

    def _joined(self, silver_df: DataFrame) -> DataFrame:
        enriched_df = silver_df.drop("is_airport_trip")
        for mart_df, features in (
            (self.hours, HOUR_FEATURES),
            (self.zones, ZONE_FEATURES),
        ):
            join_keys = [name for name in mart_df.columns if name not in features]
            enriched_df = enriched_df.join(mart_df, join_keys, "left")
        return enriched_df


def _alias_features(features: Mapping[str, str]) -> list[Column]:
    return [col(column).alias(feature) for feature, column in features.items()]


def running_totals(
    silver_df: DataFrame,
    year: int,
    *,
    own_month: bool,
    first_year: int = FIRST_PLAUSIBLE_YEAR,
) -> tuple[DataFrame, DataFrame]:
    """Compute cumulative totals for the hourly and location marts as of each month of `year`.

    A month's rows cover all trips from `first_year` to the month's end if `own_month` is set,
    otherwise to its start. Trips are scanned once; only their monthly totals are re-aggregated.
    """
    effective_month = col("pickup_month") + (0 if own_month else 1)
    history_df = (
        silver_df.filter(
            picked_up_between(date(first_year, 1, 1), date(year + 1, 1, 1))
        )
        .withColumn("first_use", when(picked_up_in(year), effective_month).otherwise(1))
        .filter(col("first_use") <= 12)
    )
    grouping_sets = {
        "hours": (*HOURLY.keys, "first_use"),
        "zones": (*LOCATION.keys, "first_use"),
    }
    totals_df = checkpoint_df(
        aggregate_grouping_sets(history_df, grouping_sets, *marts.totals())
        .withColumn("pickup_month", explode(sequence("first_use", lit(12))))
        .groupBy("grain", *HOURLY.keys, *LOCATION.keys, "pickup_month")
        .agg(*marts.rollup_totals())
    )
    return totals_df.filter(col("grain") == "hours"), totals_df.filter(
        col("grain") == "zones"
    )


def prior_month_features(silver_df: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Enrich each trip in `year` with hour and zone averages from prior months only.

    This avoids the target leakage of the stored marts, whose averages include the trip's own tip.
    """
    hour_totals_df, zone_totals_df = running_totals(silver_df, year, own_month=False)
    trips_df = enriched_df = silver_df.filter(picked_up_in(year))
    for totals_df, mart, count_col, suffix in (
        (hour_totals_df, HOURLY, "hour_trips", "hour"),
        (zone_totals_df, LOCATION, "zone_trips", "loc"),
    ):
        join_keys = ["pickup_month", *mart.keys]
        averages_df = totals_df.select(
            *join_keys,
            marts.TRIPS.alias(count_col),
            marts.MEAN_FARE.alias(f"g_avg_fare_{suffix}"),
            marts.MEAN_TIP_PCT.alias(f"g_avg_tip_pct_{suffix}"),
        )
        enriched_df = enriched_df.join(
            broadcast_if_small(averages_df), join_keys, "left"
        ).fillna(0, count_col)
    added_columns = [
        name for name in enriched_df.columns if name not in trips_df.columns
    ]
    return enriched_df.select("row_id", LABEL, "is_airport_trip", *added_columns)


def check_model_inputs(inputs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Report whether each input feature of each saved model is supplied, and its null count."""
    row_exprs = (
        {"feature_name": lit(name), "null_rows": count_if(isnull(name))}
        for name in FEATURES
    )
    is_supplied = isnotnull("null_rows")
    return inputs_df.join(
        aggregate_to_rows(features_df, [], row_exprs), "feature_name", "left"
    ).select(
        "model_version",
        "feature_no",
        "feature_name",
        is_supplied.alias("supplied"),
        "null_rows",
        bool_and(is_supplied)
        .over(Window.partitionBy("model_version"))
        .alias("model_ready"),
    )
