"""Tests for cleaning, loading and merging the silver table."""

import hashlib
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from farehouse.limits import KEY_FILTER_WORDS
from farehouse.silver import duckdb_sql, keys, quarantine, queries
from farehouse.silver.merge import merge_deliveries, merge_updates, preview_merge
from farehouse.silver.schema import DERIVED_COLUMNS, SILVER_COLUMNS
from farehouse.silver.transform import valid_trips
from tests.compare import assert_matches_sql, assert_same_rows, create_duckdb_connection
from tests.rows import raw, silver, trip, update, updates


def read_silver_tips(lake):
    return lake.silver.read().select("pickup_month", "tip_amount")


def crash(*_args):
    raise RuntimeError("crashed")


def test_silver_computes_all_derived_columns(spark):
    silver_df = silver(
        spark, trip("2023-01-01 08:00", 900, ratecodeid=2, dolocationid=None)
    )
    row_id = hashlib.md5(b"2023-01-01 08:00:00|2023-01-01 08:15:00|1||10.0").hexdigest()
    assert tuple(silver_df.columns) == SILVER_COLUMNS
    assert_same_rows(
        silver_df.select(*DERIVED_COLUMNS), [(15.0, 8.0, 20.0, 8, 1, 1, 1, row_id)]
    )


def test_validation_rules_at_boundary_values(spark):
    valid_rows = [
        trip(passenger_count=8),
        trip(fare_amount=0.01),
        trip(seconds=1),
        trip(vendorid=None),
    ]
    invalid_rows = [
        *(trip(passenger_count=count) for count in (0, 9, None)),
        *(trip(fare_amount=fare) for fare in (0.0, None)),
        *(trip(trip_distance=miles) for miles in (0.0, None)),
        trip(seconds=0),
        trip(tpep_pickup_datetime=None),
    ]
    assert silver(spark, *valid_rows).count() == len(valid_rows)
    assert silver(spark, *invalid_rows).isEmpty()
    rejected_df = quarantine.get_rejected_rows(raw(spark, *valid_rows, *invalid_rows))
    assert_same_rows(
        rejected_df.drop("first_rule", "failed_rules"), raw(spark, *invalid_rows)
    )


def test_null_and_negative_tips_and_totals_become_zero(spark):
    silver_df = silver(
        spark, trip(tip_amount=None, total_amount=-1.0), trip(tip_amount=-2.0)
    )
    amounts_df = silver_df.select("tip_amount", "total_amount", "tip_pct")
    assert_same_rows(amounts_df, [(0.0, 0.0, 0.0), (0.0, 13.5, 0.0)])


def test_merge_ignores_stale_updates_once_versions_are_tracked(spark, lake):
    newer_updates_df = updates(spark, update(1, "2023-05-01", trip(tip_amount=5.0)))
    merge_updates(lake.silver, newer_updates_df, track_versions=True)
    merge_updates(
        lake.silver, updates(spark, update(2, "2023-04-01", trip(tip_amount=4.0)))
    )
    assert_same_rows(read_silver_tips(lake), [(1, 5.0)])


def test_merge_log_includes_batches_without_valid_rows(spark, lake):
    merge_log_df = merge_deliveries(
        lake.silver,
        updates(
            spark,
            update(1, "2023-03-12 02:30", trip(fare_amount=-10.0)),
            update(2, "2023-04-01", trip()),
        ),
    )
    assert_same_rows(
        merge_log_df,
        [
            (datetime(2023, 3, 12, 2, 30), 1, 0, 0, 0, 0, 0.0),
            (datetime(2023, 4, 1), 1, 1, 1, 0, 1, 2.0),
        ],
    )


def test_merge_preview_detects_change_in_any_duplicate(spark):
    unchanged, conflicting, untouched, new = (
        trip(pulocationid=zone) for zone in (1, 2, 3, None)
    )
    target_df = silver(
        spark,
        unchanged,
        unchanged,
        conflicting,
        conflicting | {"store_and_fwd_flag": "n"},
        untouched,
    )
    records = enumerate((unchanged, conflicting, new))
    updates_df = updates(
        spark, *(update(update_id, "2023-05-01", row) for update_id, row in records)
    )
    assert_same_rows(
        preview_merge(target_df, updates_df).drop("pickup_year", "pickup_month"),
        [
            ("same", 1, 2, 2),
            ("change", 1, 2, 2),
            ("untouched", 1, 1, 1),
            ("insert", 1, 0, 1),
        ],
    )


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_key_collisions_distinguish_exact_duplicates_from_conflicts(
    spark, configure, filter_words
):
    configure(KEY_FILTER_WORDS.setting, filter_words)
    no_origin = trip(pulocationid=None, dolocationid=7)
    no_destination = trip(pulocationid=7, dolocationid=None)
    raw_df = raw(
        spark, trip(), trip(), trip(vendorid=None), no_origin, no_origin, no_destination
    )
    collisions_df = keys.key_collisions(valid_trips(raw_df))
    assert_same_rows(
        collisions_df.select("pu_location_id", "row_count", "variant_count", "kind"),
        [(1, 3, 2, "conflict"), (None, 2, 1, "repeat")],
    )


def test_deduplication_selects_same_whole_row_regardless_of_input_order(spark):
    trips = [
        trip(tip_amount=1.0),
        trip(vendorid=None, tip_amount=9.0),
        trip(vendorid=2),
    ]
    for ordered_trips in (trips, trips[::-1]):
        deduplicated_df = keys.deduplicate_by_key(
            valid_trips(raw(spark, *ordered_trips))
        )
        assert_same_rows(
            deduplicated_df.select("vendor_id", "tip_amount", "row_count"),
            [(None, 9.0, 3)],
        )


def test_random_samples_are_drawn_from_target_year(spark, data_dir, duck):
    sql = f"SELECT {duckdb_sql.KEY} FROM ({duckdb_sql.TARGET_YEAR_SILVER})"
    population = Counter(duck.sql(sql).fetchall())
    sampled_rows = queries.sample_to_target(spark, data_dir).collect()
    large_sample, small_sample = (
        Counter(row[1:] for row in sampled_rows if row[0] == n) for n in (500_000, 1000)
    )
    assert large_sample == population
    assert small_sample < population
    assert small_sample.total() == pytest.approx(1000, abs=5 * math.sqrt(1000))


def test_sample_returns_all_trips_when_target_exceeds_population(spark, odd_dir):
    sql = f"""SELECT unnest([500000, 1000]) AS target_rows, {duckdb_sql.KEY}
              FROM ({duckdb_sql.TARGET_YEAR_SILVER})"""
    assert_matches_sql(
        queries.sample_to_target(spark, odd_dir), create_duckdb_connection(odd_dir), sql
    )
