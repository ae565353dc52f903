"""Data quality audits of the raw taxi meter feeds.

`conformed` holds all raw rows, uncleaned, with silver column names and a `file_month` column.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofweek,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR, TARGET_YEAR
from farehouse.functions.digests import fingerprint
from farehouse.functions.numbers import to_hundredths, sum_or_zero
from farehouse.functions.times import month_index
from farehouse.operators.frames import alias_columns, union_all, union_with_label
from farehouse.operators.key_filter import KeyFilter, find_duplicate_candidates
from farehouse.scratch import stored_copy
from farehouse.silver.periods import picked_up_in, picked_up_since
from farehouse.silver.schema import KEY_COLUMNS
from farehouse.silver.transform import CLEANING_RULES
from farehouse.sources.monthly_folders import FILE_MONTH

# The charges that should sum to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _raw_vendor() -> Column:
    """Return `vendor_id` cast to the type used in the raw files."""
    return col("vendor_id").cast("bigint").alias("vendor_id")


def timeliness_by_file(
    conformed: DataFrame, first_year: int = FIRST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Count rows and valid trips per file with on-time, late, future, corrupt or null pickup times."""
    months_late = col("months_late")
    timing = (
        when(isnull("pickup_datetime"), "no_pickup")
        .when(~picked_up_since(first_year), "corrupt_year")
        .when(months_late > 0, "late")
        .when(months_late < 0, "future")
        .otherwise("on_time")
    )
    lateness = month_index(FILE_MONTH) - month_index("pickup_datetime")
    return (
        conformed.withColumn("months_late", lateness)
        .groupBy(FILE_MONTH, timing.alias("timing"))
        .agg(
            count("*").alias("row_count"),
            count_if(CLEANING_RULES.passes()).alias("valid_count"),
            F.min(months_late).alias("min_months_late"),
            F.max(months_late).alias("max_months_late"),
        )
    )


def vendor_scorecard(conformed: DataFrame) -> DataFrame:
    """Report current and previous-month validity rates and common issues per file and vendor.

    Only the few rows with duplicate hashes are shuffled in full for a column-by-column comparison.
    """
    group_cols = FILE_MONTH, _raw_vendor()
    metrics = {
        "row_count": count("*"),
        "valid_count": count_if(CLEANING_RULES.passes()),
        "missing_passengers": count_if(isnull("passenger_count")),
        "negative_fares": count_if(col("fare_amount") < 0),
    }
    counts = conformed.groupBy(*group_cols).agg(*alias_columns(metrics))
    candidate_counts = (
        find_duplicate_candidates(conformed, conformed.columns)
        .groupBy(*conformed.columns)
        .count()
    )
    duplicate_counts = candidate_counts.select(
        *group_cols, (col("count") - 1).alias("surplus_copies")
    )
    month_window = Window.partitionBy("vendor_id").orderBy(month_index(FILE_MONTH))
    return (
        union_all([counts, duplicate_counts])
        .groupBy(FILE_MONTH, "vendor_id")
        .agg(*(sum_or_zero(name).alias(name) for name in (*metrics, "surplus_copies")))
        .withColumn("valid_rate", col("valid_count") / col("row_count"))
        .withColumn(
            "previous_valid_rate",
            F.max("valid_rate").over(month_window.rangeBetween(-1, -1)),
        )
    )


def summarize_total_discrepancies(conformed: DataFrame) -> DataFrame:
    """Summarize discrepancies between totals and the sum of their charges per file and vendor."""
    charge_cents = sum(
        to_hundredths(coalesce(name, lit(0.0))) for name in CHARGE_COLUMNS
    )
    discrepancy = col("gap")
    return (
        conformed.withColumn(
            "gap", (to_hundredths("total_amount") - charge_cents).cast("bigint")
        )
        .groupBy(FILE_MONTH, _raw_vendor())
        .agg(
            count("*").alias("row_count"),
            count_if(discrepancy.isNull()).alias("no_total_rows"),
            count_if(discrepancy == 0).alias("balanced_rows"),
            count_if(discrepancy > 0).alias("over_rows"),
            count_if(discrepancy < 0).alias("under_rows"),
            sum_or_zero(discrepancy).alias("net_gap_cents"),
            coalesce(F.max(F.abs(discrepancy)), lit(0)).alias("max_gap_cents"),
        )
    )


def match_reversals(conformed: DataFrame) -> DataFrame:
    """Match negative fares to the valid trips they cancel, which silver still counts as revenue.

    Both sides are unioned and counted by key to avoid join fan-out from duplicates. Prefiltering
    on the small set of reversal keys keeps unrelated trips out of the shuffle.
    """
    has_timestamps = isnotnull("pickup_datetime") & isnotnull("dropoff_datetime")
    fare = col("fare_amount")
    is_reversal = col("is_reversal")
    reversal_keys = conformed.filter(has_timestamps & (fare < 0)).withColumn(
        "fare_amount", -fare
    )
    reversal_keys = stored_copy(reversal_keys.select(*KEY_COLUMNS).hint("rebalance"))
    valid_keys = conformed.filter(CLEANING_RULES.passes()).select(*KEY_COLUMNS)
    key_hash = fingerprint(*KEY_COLUMNS)
    candidate_keys = KeyFilter.of(reversal_keys, key_hash).candidates(
        valid_keys, key_hash
    )
    cancelled_count = least("reversal_rows", "counterpart_rows")
    return (
        union_with_label("is_reversal", {True: reversal_keys, False: candidate_keys})
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_if(is_reversal).alias("reversal_rows"),
            count_if(~is_reversal).alias("counterpart_rows"),
        )
        .filter(col("reversal_rows") > 0)
        .withColumn("cancelled_trips", cancelled_count)
        .withColumn("overstated_revenue", cancelled_count * col("fare_amount"))
    )


def zone_usage(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone ID, flagging missing, unlisted and unused IDs."""
    trip_endpoints = posexplode(array("pu_location_id", "do_location_id")).alias(
        "end", "zone"
    )
    is_pickup = col("end") == 0
    zone_counts = (
        conformed.select(trip_endpoints)
        .groupBy(col("zone").cast("bigint").alias("location_id"))
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    status = (
        when(isnull("location_id"), "missing")
        .when(isnull("listed"), "unlisted")
        .when(isnull("pickups"), "unused")
        .otherwise("ok")
    )
    return (
        zone_counts.join(
            zones.select("location_id", lit(True).alias("listed")),
            "location_id",
            "full",
        )
        .select("location_id", status.alias("status"), "pickups", "dropoffs")
        .fillna(0, ["pickups", "dropoffs"])
    )


def volume_gaps(
    cleaned: DataFrame,
    year: int = TARGET_YEAR,
    lookback_weeks: int = 4,
    min_volume_ratio: float = 0.5,
) -> DataFrame:
    """Compare each vendor's trip count on every day of the year to its trailing weekday average."""
    daily_counts = (
        cleaned.filter(picked_up_in(year) & isnotnull("vendor_id"))
        .groupBy(_raw_vendor(), col("pickup_datetime").cast("date").alias("day"))
        .count()
    )
    # A vendor's map has at most one entry for each day of the year.
    trips_by_day = map_from_entries(collect_list(struct("day", "count")))
    date_spine = explode(sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31))))
    weekday_window = Window.partitionBy("vendor_id", dayofweek("pickup_date")).orderBy(
        "pickup_date"
    )
    is_low_volume = col("trip_count") < min_volume_ratio * col("expected_trips")
    return (
        daily_counts.groupBy("vendor_id")
        .agg(trips_by_day.alias("days"))
        .withColumn("pickup_date", date_spine)
        .withColumn(
            "trip_count", coalesce(try_element_at("days", "pickup_date"), lit(0))
        )
        .drop("days")
        .withColumn(
            "expected_trips",
            avg("trip_count").over(weekday_window.rowsBetween(-lookback_weeks, -1)),
        )
        .withColumn("is_gap", coalesce(is_low_volume, lit(False)))
    )
