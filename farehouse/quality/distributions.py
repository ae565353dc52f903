"""Distribution audits of cleaned data: outliers, drift and corrupt years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    ln,
    transform,
    when,
    zip_with,
)

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR, TARGET_YEAR
from farehouse.functions.numbers import to_hundredths, sum_where
from farehouse.gold.marts import HOURLY, LOCATION
from farehouse.operators.frames import (
    NamedColumns,
    aggregate_grouping_sets,
    alias_columns,
)
from farehouse.operators.joins import join_null_safe, materialize_lookup_table
from farehouse.operators.ranking import quantile_position, values_at_positions
from farehouse.scratch import checkpoint_df
from farehouse.silver.periods import picked_up_in, picked_up_since
from farehouse.silver.transform import trip_duration_seconds

# Outliers lie more than this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 1.5

# Additive smoothing applied to every bin count to avoid log(0) for empty bins.
_BIN_SMOOTHING = 0.5


def _histogram(trips: DataFrame, key: str, measures: NamedColumns) -> DataFrame:
    """Count trips per key, measure and value, checkpointing so the trips are scanned only once."""
    unpivoted_df = trips.select(key, *alias_columns(measures)).unpivot(
        key, None, "measure", "value"
    )
    return checkpoint_df(
        unpivoted_df.groupBy(key, "measure", "value").agg(F.count("*").alias("trips"))
    )


def outliers_by_zone(cleaned: DataFrame) -> DataFrame:
    """Compute exact quartiles and count trips outside Tukey's fences per pickup zone and measure."""
    measures = {
        "fare_cents": to_hundredths("fare_amount").cast("bigint"),
        "distance_hundredths": to_hundredths("trip_distance").cast("bigint"),
        "seconds": trip_duration_seconds(),
    }
    histogram = _histogram(cleaned, "pu_location_id", measures)
    keys = ["pu_location_id", "measure"]
    positions = {"q1": quantile_position(1, 4), "q3": quantile_position(3, 4)}
    quartiles = values_at_positions(histogram, keys, "value", positions, weight="trips")
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_margin = _IQR_MULTIPLIER * (q3 - q1)
    return (
        join_null_safe(histogram, materialize_lookup_table(quartiles), keys)
        .groupBy(*keys, col("group_size").alias("trip_count"), q1, q3)
        .agg(
            sum_where(value < q1 - fence_margin, "trips").alias("low_outliers"),
            sum_where(value > q3 + fence_margin, "trips").alias("high_outliers"),
            F.max(value).alias("max_value"),
        )
    )


def monthly_drift(
    silver: DataFrame,
    year: int = TARGET_YEAR,
    baseline_month: int = 1,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of four measures against a baseline.

    Bin edges are the baseline month's exact quantiles. PSI is null if that month has no trips.
    """
    measures = {
        "fare": col("fare_amount"),
        "distance": col("trip_distance"),
        "seconds": trip_duration_seconds().cast("double"),
        "tip_pct": col("tip_pct"),
    }
    histogram = _histogram(silver.filter(picked_up_in(year)), "pickup_month", measures)
    is_baseline = col("pickup_month") == baseline_month
    positions = {f"cut_{k}": quantile_position(k, num_bins) for k in range(1, num_bins)}
    bin_edges = values_at_positions(
        histogram.filter(is_baseline), ["measure"], "value", positions, weight="trips"
    ).select("measure", array_distinct(array(*positions)).alias("cuts"))

    # Safe to broadcast: there is one row of bin edges for each of the four measures.
    binned_df = histogram.join(broadcast(bin_edges), "measure", "left").withColumns(
        {
            "bin": array_size(F.filter("cuts", lambda edge: col("value") > edge)),
            "bins": array_size("cuts") + 1,
        }
    )
    monthly_stats = binned_df.groupBy("pickup_month", "measure", "bins").agg(
        F.sum("trips").alias("trip_count"),
        (F.sum(col("value") * col("trips")) / F.sum("trips")).alias("mean_value"),
        array(*(sum_where(col("bin") == i, "trips") for i in range(num_bins))).alias(
            "counts"
        ),
    )
    smoothed_total = col("trip_count") + _BIN_SMOOTHING * col("bins")
    bin_counts = F.slice("counts", 1, col("bins"))
    shares = transform(
        bin_counts, lambda count: (count + _BIN_SMOOTHING) / smoothed_total
    )
    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("measure")
    )
    return (
        monthly_stats.withColumn("shares", shares)
        .withColumn("baseline", baseline)
        .withColumn("psi", _population_stability_index("shares", "baseline"))
        .select("pickup_month", "measure", "trip_count", "mean_value", "psi")
    )


def _population_stability_index(shares: str, baseline_shares: str) -> Column:
    terms = zip_with(shares, baseline_shares, lambda p, q: (p - q) * ln(p / q))
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def corrupt_year_impact(
    silver: DataFrame, first_year: int = FIRST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Compare the affected hourly and location mart rows with and without corrupt-year trips."""
    has_valid_year = picked_up_since(first_year)
    metrics = {
        "trips_all": F.count("*"),
        "trips_kept": count_if(has_valid_year),
        "avg_fare_all": avg("fare_amount"),
        "avg_fare_kept": avg(when(has_valid_year, col("fare_amount"))),
        "avg_tip_pct_all": avg("tip_pct"),
        "avg_tip_pct_kept": avg(when(has_valid_year, col("tip_pct"))),
    }
    grains = {"hourly": HOURLY.keys, "location": LOCATION.keys}
    return (
        aggregate_grouping_sets(silver, grains, *alias_columns(metrics))
        .filter(col("trips_kept") < col("trips_all"))
        .select(col("grain").alias("mart"), *HOURLY.keys, *LOCATION.keys, *metrics)
    )
