"""Tests for data quality audits, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from farehouse.errors import RowCountMismatchError
from farehouse.gold.jobs import PUBLISHED_MARTS, build_gold
from farehouse.quality import changes, distributions, feeds
from farehouse.quality.reconciliation import reconcile
from farehouse.silver.schema import TRIP_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import (
    FEBRUARY,
    JANUARY,
    ZONE_FILE_SCHEMA,
    make_dataframe,
    raw,
    silver,
    trip,
    update,
    updates,
)


def conformed(spark, *trips):
    return TRIP_SCHEMA.conform(raw(spark, *trips), keep=["file_month"])


def test_reconciliation_detects_missing_trip_changed_fare_and_stale_mart(spark, lake):
    trips = [trip(), trip("2009-01-01"), trip(fare_amount=-10.0)]
    lake.silver.overwrite(silver(spark, *trips))
    build_gold(lake, PUBLISHED_MARTS)
    assert reconcile(lake, conformed(spark, *trips)).count() == 7
    with pytest.raises(RowCountMismatchError, match="Trips in silver"):
        reconcile(lake, conformed(spark, *trips, trip()))
    with pytest.raises(RowCountMismatchError, match="Fare cents in silver"):
        reconcile(lake, conformed(spark, trip(fare_amount=10.01), *trips[1:]))
    lake.silver.append(silver(spark, trip()))
    with pytest.raises(RowCountMismatchError, match="Trips in gold_hourly"):
        reconcile(lake, conformed(spark, *trips, trip()))


def test_reversal_cancels_at_most_one_trip(spark):
    paid_trip, reversal = (
        trip(pulocationid=None, fare_amount=fare) for fare in (10.0, -10.0)
    )
    trips_df = conformed(
        spark, paid_trip, paid_trip, *[reversal] * 3, trip(fare_amount=-4.0), trip()
    )
    reversals_df = feeds.match_reversals(trips_df)
    assert_same_rows(
        reversals_df.select(reversals_df.columns[4:]),
        [(10.0, 3, 2, 2, 20.0), (4.0, 1, 0, 0, 0.0)],
    )


def test_scorecard_compares_only_with_previous_calendar_month(spark):
    trips = [
        trip(),
        trip(),
        trip("2023-02-01", passenger_count=None),
        trip("2023-04-01"),
    ]
    scorecard_df = feeds.vendor_scorecard(
        conformed(spark, *(t | {"vendorid": None} for t in trips))
    )
    assert_same_rows(
        scorecard_df.select(
            "file_month", "surplus_copies", "valid_rate", "previous_valid_rate"
        ),
        [
            (JANUARY, 1, 1.0, None),
            (FEBRUARY, 0, 0.0, 1.0),
            (date(2023, 4, 1), 0, 1.0, None),
        ],
    )


def test_totals_are_compared_in_whole_cents(spark):
    balanced_trip = trip(
        extra=0.1, tolls_amount=0.2, airport_fee=None, total_amount=13.8
    )
    trips_df = conformed(
        spark, balanced_trip, trip(total_amount=13.49), trip(total_amount=None)
    )
    assert_same_rows(
        feeds.summarize_total_discrepancies(trips_df),
        [(JANUARY, 1, 3, 1, 1, 0, 1, -1, 1)],
    )


def test_zones_are_classified_as_missing_unlisted_unused_or_ok(spark):
    zones_df = make_dataframe(
        spark, ZONE_FILE_SCHEMA, [(1, None, None), (5, None, None)]
    )
    assert_same_rows(
        feeds.zone_usage(conformed(spark, trip(), trip(dolocationid=None)), zones_df),
        [
            (None, "missing", 0, 1),
            (1, "ok", 2, 0),
            (2, "unlisted", 0, 1),
            (5, "unused", 0, 0),
        ],
    )


def test_volume_gaps_flags_days_below_half_of_weekday_baseline(spark):
    trips_df = silver(spark, *[trip("2023-01-03")] * 4, *[trip("2023-01-10")] * 2)
    tuesdays = [date(2023, 1, day) for day in (3, 10, 17)]
    daily_volume_df = feeds.volume_gaps(trips_df)
    assert daily_volume_df.count() == 365
    assert_same_rows(
        daily_volume_df.filter(col("pickup_date").isin(tuesdays)).drop(
            "vendor_id", "pickup_date"
        ),
        [(4, None, False), (2, 4.0, False), (0, 3.0, True)],
    )


def test_value_at_iqr_fence_is_not_an_outlier(spark):
    fares = (6.99, 10.0, 10.0, 11.0, 12.0, 12.0, 15.0, 15.01)
    outlier_stats_df = distributions.outliers_by_zone(
        silver(spark, *(trip(fare_amount=f) for f in fares))
    )
    assert_same_rows(
        outlier_stats_df.filter("measure = 'fare_cents'"),
        [(1, "fare_cents", 8, 1000, 1200, 1, 1, 1501)],
    )


def test_drift_index_is_null_without_baseline_month(spark):
    drift_df = distributions.monthly_drift(silver(spark, trip("2023-02-01")))
    assert_same_rows(drift_df.filter("measure = 'fare'"), [(2, "fare", 1, 10.0, None)])


def test_clamped_amount_summary_counts_only_valid_trips(spark):
    trips = [trip(tip_amount=tip) for tip in (None, -1.25, 0.0)]
    trips_df = conformed(spark, *trips, trip(tip_amount=-9.0, fare_amount=-10.0))
    assert_same_rows(
        changes.summarize_clamped_amounts(trips_df).drop("file_month"),
        [("tip_amount", 3, 1, 1, 1.25), ("total_amount", 3, 0, 0, 0.0)],
    )


def test_nulls_in_update_are_reported_as_cleared_values(spark):
    target_df = silver(spark, trip(), trip(vendorid=None), trip("2023-02-01"))
    updates_df = updates(spark, update(1, "2023-03-01", trip(ratecodeid=None)))
    assert_same_rows(
        changes.overwritten_values(target_df, updates_df).filter("changed_rows > 0"),
        [("vendor_id", 2, 1, 1, 0), ("ratecode_id", 2, 2, 0, 2)],
    )
