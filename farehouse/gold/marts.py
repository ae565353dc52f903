"""Mart definitions and the aggregations that build them from silver.

Every measure is derived from a few additive totals, so multiple marts, subtotals or running totals
can be computed in a single scan. Monetary amounts are summed in whole cents, so results are
independent of input order and batching.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR
from farehouse.functions.reuse import reused
from farehouse.lake import Lake
from farehouse.operators.frames import aggregate_grouping_sets
from farehouse.scratch import checkpoint_df
from farehouse.silver.periods import picked_up_since, with_calendar_columns
from farehouse.sources.table import Table

# Additive SQL aggregates over silver rows. Spark prunes those that no measure uses.
TOTALS = {
    "trips": "count(*)",
    "fare_cents": "sum(rint(fare_amount * 100))",
    "tip_cents": "sum(rint(tip_amount * 100))",
    "tip_pct_hundredths": "sum(rint(tip_pct * 100))",
    "seconds": "sum(rint(trip_duration_minutes * 60))",
    "speed_sum": "sum(speed_mph)",
    "trips_with_speed": "count(speed_mph)",
    "airport_trips": "sum(is_airport_trip)",
    "trips_with_rate": "count(is_airport_trip)",
}


@reused
def totals() -> tuple[Column, ...]:
    """Return the aggregate expressions that compute `TOTALS` from silver rows."""
    return tuple(expr(agg_sql).alias(name) for name, agg_sql in TOTALS.items())


def rollup_totals() -> list[Column]:
    """Return the aggregate expressions that roll up existing totals to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS]


@dataclass(frozen=True)
class Measure:
    """A SQL expression over the totals, with an optional rounding precision."""

    formula: str
    digits: int | None = None

    def rounded(self, digits: int) -> "Measure":
        """Return a copy of this measure that rounds half up to `digits` decimal places."""
        return replace(self, digits=digits)

    @reused
    def alias(self, name: str) -> Column:
        """Return the measure as a column with the given name."""
        value = expr(self.formula)
        return (value if self.digits is None else F.round(value, self.digits)).alias(
            name
        )


# Revenue is the sum of metered fares, not of total billed amounts.
REVENUE = Measure("fare_cents / 100")
TIPS = Measure("tip_cents / 100")
TRIPS = Measure("trips")
MEAN_FARE = Measure("fare_cents / (100 * trips)")
MEAN_TIP = Measure("tip_cents / (100 * trips)")
MEAN_TIP_PCT = Measure("tip_pct_hundredths / (100 * trips)")
MEAN_MINUTES = Measure("seconds / (60 * trips)")
MEAN_SPEED = Measure("try_divide(speed_sum, trips_with_speed)")
AIRPORT_RATE = Measure("try_divide(airport_trips, trips_with_rate)")


@dataclass(frozen=True)
class Mart:
    """An aggregate table with grouping keys, a trip count and measures, in that column order."""

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, Measure]
    count_column: str = "trip_count"
    partition_by: tuple[str, ...] = ()
    first_year: int | None = None
    leading_keys: tuple[str, ...] = ()

    @property
    def order(self) -> list[str]:
        """Sort keys for storage and display: `leading_keys`, then the remaining keys."""
        return list(dict.fromkeys([*self.leading_keys, *self.keys]))

    def table(self, lake: Lake) -> Table:
        """Return the lake table that stores this mart."""
        return lake.table(f"gold/{self.name}", *self.partition_by)

    def covered(self, trips_df: DataFrame) -> DataFrame:
        """Add calendar columns and filter out trips before `first_year`, if set."""
        df = with_calendar_columns(trips_df)
        return (
            df
            if self.first_year is None
            else df.filter(picked_up_since(self.first_year))
        )

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming silver DataFrame into the mart."""
        return self.from_totals(
            self.covered(silver_df).groupBy(*self.keys).agg(*totals())
        )

    def from_totals(self, totals_df: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the mart's columns from grouping keys and pre-aggregated totals."""
        measures = (measure.alias(name) for name, measure in self.measures.items())
        return totals_df.select(
            *extra_keys, *self.keys, TRIPS.alias(self.count_column), *measures
        )


HOURLY = Mart(
    "gold_hourly_stats",
    keys=("pickup_hour", "pickup_dayofweek"),
    measures={
        "avg_fare": MEAN_FARE.rounded(4),
        "avg_tip_pct": MEAN_TIP_PCT.rounded(4),
        "avg_trip_duration_minutes": MEAN_MINUTES.rounded(4),
        "avg_speed_mph": MEAN_SPEED.rounded(4),
        "avg_tip_amount": MEAN_TIP.rounded(4),
    },
    leading_keys=("pickup_dayofweek",),
)

LOCATION = Mart(
    "gold_location_stats",
    keys=("pu_location_id",),
    measures={
        "avg_fare": MEAN_FARE.rounded(4),
        "avg_tip_pct": MEAN_TIP_PCT.rounded(4),
        "avg_trip_duration_minutes": MEAN_MINUTES.rounded(4),
        "avg_tip_amount": MEAN_TIP.rounded(4),
        "airport_trip_rate": AIRPORT_RATE.rounded(4),
    },
)

MONTHLY_ALL_YEARS = Mart(
    "gold_monthly_stats",
    keys=("pickup_year", "pickup_month"),
    measures={
        "total_revenue": REVENUE,
        "total_tips": TIPS,
        "avg_fare": MEAN_FARE.rounded(4),
        "avg_tip_pct": MEAN_TIP_PCT.rounded(4),
        "avg_speed_mph": MEAN_SPEED.rounded(4),
        "avg_trip_duration_minutes": MEAN_MINUTES.rounded(4),
    },
    count_column="total_trips",
    partition_by=("pickup_year", "pickup_month"),
)

# The published monthly mart excludes years from faulty clocks and rounds the average fare to cents.
MONTHLY = replace(
    MONTHLY_ALL_YEARS,
    measures={**MONTHLY_ALL_YEARS.measures, "avg_fare": MEAN_FARE.rounded(2)},
    first_year=FIRST_PLAUSIBLE_YEAR,
)


def build_marts_single_scan(
    silver_df: DataFrame, marts: Sequence[Mart]
) -> list[DataFrame]:
    """Compute multiple marts in a single scan of silver, without caching it."""
    grains = {",".join(_grain(mart)): _grain(mart) for mart in marts}
    totals_df = checkpoint_df(
        aggregate_grouping_sets(with_calendar_columns(silver_df), grains, *totals())
    )

    def extract_mart(mart: Mart) -> DataFrame:
        grain_df = totals_df.filter(col("grain") == ",".join(_grain(mart)))
        if mart.first_year is not None:
            filtered_df = grain_df.filter(col("pickup_year") >= mart.first_year)
            grain_df = filtered_df.groupBy(*mart.keys).agg(*rollup_totals())
        return mart.from_totals(grain_df)

    return [extract_mart(mart) for mart in marts]


def _grain(mart: Mart) -> list[str]:
    """Return the grouping keys, plus `pickup_year` if needed to filter after the shared scan."""
    return sorted(
        set(mart.keys) if mart.first_year is None else {*mart.keys, "pickup_year"}
    )
