"""Reconcile trip counts and fare totals from bronze through to the gold marts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR
from farehouse.errors import require_equal
from farehouse.functions.numbers import to_hundredths, sum_or_zero
from farehouse.gold.marts import HOURLY, LOCATION, MONTHLY, Mart
from farehouse.lake import Lake
from farehouse.operators.frames import (
    NamedColumns,
    aggregate_to_rows,
    create_report_df,
    union_all,
)
from farehouse.silver.periods import picked_up_since
from farehouse.silver.transform import CLEANING_RULES

# Maps each layer to its source layer and the subset of source rows that it excludes.
_LAYER_LINEAGE = {
    "silver": ("bronze", "rejected"),
    "gold_hourly": ("silver", None),
    "gold_location": ("silver", None),
    "gold_monthly": ("silver", "bad_years"),
}


class _LayerTotals(NamedTuple):
    trips: int = 0
    fare_cents: int | None = 0


def reconcile(
    lake: Lake, conformed_df: DataFrame, first_year: int = FIRST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Return trip counts and fare cents per layer. Raise ImbalanceError on a mismatch.

    `conformed_df` holds the raw rows that silver was built from; other layers are read from
    storage. Merged corrections add trips that are not in bronze, so run this after a full load.
    """
    layer_dfs = [
        _aggregate_layer_and_subset(
            conformed_df, "bronze", "rejected", CLEANING_RULES.fails()
        ),
        _aggregate_layer_and_subset(
            lake.silver.read(), "silver", "bad_years", ~picked_up_since(first_year)
        ),
        _mart_totals(lake, HOURLY, "gold_hourly"),
        _mart_totals(lake, LOCATION, "gold_location"),
        _mart_totals(lake, MONTHLY, "gold_monthly", col("total_revenue")),
    ]
    totals = {
        layer: _LayerTotals(*metrics)
        for layer, *metrics in union_all(layer_dfs).collect()
    }
    expected_trips = {}
    for layer, (source_name, excluded_name) in _LAYER_LINEAGE.items():
        source = totals[source_name]
        excluded = totals.get(excluded_name, _LayerTotals())
        expected_trips[layer] = source.trips - excluded.trips
        require_equal(f"Trips in {layer}", totals[layer].trips, expected_trips[layer])
        if totals[layer].fare_cents is not None:
            expected_cents = source.fare_cents - excluded.fare_cents
            require_equal(
                f"Fare cents in {layer}", totals[layer].fare_cents, expected_cents
            )
    return create_report_df(
        lake.spark,
        [
            (layer, *metrics, expected_trips.get(layer))
            for layer, metrics in totals.items()
        ],
        "layer string, trips bigint, fare_cents bigint, expected_trips bigint",
    )


def _aggregate_layer_and_subset(
    trips_df: DataFrame, layer: str, subset: str, in_subset: Column
) -> DataFrame:
    fare = col("fare_amount")
    layer_totals = _layer_total_columns(layer, count("*"), fare)
    subset_totals = _layer_total_columns(
        subset, count_if(in_subset), when(in_subset, fare)
    )
    return aggregate_to_rows(trips_df, [], [layer_totals, subset_totals])


def _mart_totals(
    lake: Lake, mart: Mart, layer: str, fare: Column | None = None
) -> DataFrame:
    totals = _layer_total_columns(layer, sum_or_zero(mart.count_column), fare)
    return aggregate_to_rows(mart.table(lake).read(), [], [totals])


def _layer_total_columns(
    layer: str, trip_count: Column, fare: Column | None
) -> NamedColumns:
    cents = (
        lit(None) if fare is None else sum_or_zero(to_hundredths(fare).cast("bigint"))
    )
    return {
        "layer": lit(layer),
        "trips": trip_count,
        "fare_cents": cents.cast("bigint"),
    }
