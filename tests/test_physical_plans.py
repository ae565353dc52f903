"""Tests for physical plan efficiency: predicate pushdown, column pruning and minimal shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import count

from farehouse.bronze import profile
from farehouse.gold.marts import HOURLY, MONTHLY
from farehouse.limits import BROADCAST_BYTES
from farehouse.operators.upsert import update_matched
from farehouse.quality import feeds
from farehouse.quality.changes import overwritten_values
from farehouse.scratch import checkpoint_df, stored_copy
from farehouse.silver import keys
from farehouse.silver.merge import merge_deliveries, merge_updates
from farehouse.silver.periods import picked_up_between
from farehouse.silver.queries import lake_with_silver, silver_trips
from farehouse.silver.schema import TRIP_SCHEMA
from farehouse.silver.transform import valid_trips
from farehouse.sources.datasets import read_dataset
from farehouse.tips.features import Enricher
from farehouse.tips.queries import load_active_model
from tests.event_log import measured_shuffles
from tests.rows import trip, update, updates


@pytest.fixture(autouse=True)
def only_requested_broadcasts(configure):
    """Disable automatic broadcast joins, since Spark would not choose them for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    return lambda: measured_shuffles(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return lake_with_silver(spark, data_dir).silver.read()


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_mart_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan
):
    plan_text = plan(HOURLY.build(silver_trips(spark, data_dir)))
    assert count_shuffles(plan_text) == 1
    assert "partial_count" in plan_text
    assert "GreaterThan(fare_amount,0.0)" in plan_text
    assert "md5" not in plan_text
    assert "tolls_amount" not in plan_text


def test_date_filters_prune_partitions_and_are_pushed_down(stored, plan):
    plan_text = plan(
        stored.filter(picked_up_between(date(2023, 11, 1), date(2024, 1, 1)))
    )
    assert re.search(r"PartitionFilters: \[pickup_month#\d+ IN \(11,12\)", plan_text)
    assert "GreaterThanOrEqual(pickup_datetime,2023-11-01" in plan_text
    assert "GreaterThanOrEqual(pickup_datetime,2020-01-01" in plan(
        MONTHLY.build(stored)
    )


@pytest.mark.parametrize("job", ["merge", "changes"])
def test_large_batch_shuffles_only_candidate_target_rows(
    spark, data_dir, configure, shuffled, job
):
    configure(BROADCAST_BYTES.setting, 0)
    silver_table = lake_with_silver(spark, data_dir).silver
    updates_df = stored_copy(read_dataset(spark, data_dir, "trip_updates").limit(20))
    with shuffled() as metrics:
        if job == "merge":
            merge_updates(silver_table, updates_df)
        else:
            overwritten_values(silver_table.read(), updates_df).collect()
    assert 0 < metrics.records < 0.15 * silver_table.read().count()


def test_audits_shuffle_full_keys_or_rows_only_for_candidates(
    spark, larger_data_dir, shuffled
):
    raw_df = read_dataset(spark, larger_data_dir, "trips_raw")
    conformed_df = TRIP_SCHEMA.conform(raw_df, ["file_month"])
    trip_count = raw_df.count()
    with shuffled() as metrics:
        feeds.match_reversals(conformed_df).collect()
    assert 0 < metrics.records < 0.1 * trip_count
    with shuffled() as metrics:
        feeds.vendor_scorecard(conformed_df).collect()
    assert 0 < metrics.bytes < 20 * trip_count


def test_full_profile_uses_one_scan_per_source_schema(spark, data_dir, plan):
    plan_text = plan(profile.full_profile([read_dataset(spark, data_dir, "trips_raw")]))
    assert (plan_text.count("FileScan"), count_shuffles(plan_text)) == (1, 1)


def test_scoring_uses_no_shuffles_or_python_udfs(spark, data_dir, stored, plan):
    features_df = Enricher.from_trips(stored).feature_rows(stored)
    plan_text = plan(load_active_model(spark, data_dir).predict(features_df))
    assert (plan_text.count("BroadcastHashJoin"), count_shuffles(plan_text)) == (2, 0)
    assert "Python" not in plan_text


def test_mart_above_size_limit_is_not_broadcast(stored, configure, plan):
    configure(BROADCAST_BYTES.setting, 100)
    plan_text = plan(Enricher.from_trips(stored).feature_rows(stored))
    assert "SortMergeJoin [pu_location_id" in plan_text


def test_broadcast_update_does_not_shuffle_target_rows(stored, plan):
    updates_df = stored.filter("pickup_month = 1")
    assert (
        count_shuffles(
            plan(update_matched(stored, updates_df, "row_id", broadcast=True))
        )
        == 0
    )


def test_duplicate_keys_are_reduced_before_shuffle(spark, data_dir, plan):
    updates_df = read_dataset(spark, data_dir, "trip_updates")
    valid_df = valid_trips(updates_df, keep=["delivered_at", "update_id"])
    assert "row_number(), 1, Partial" in plan(keys.latest_per_key(valid_df))
    assert "partial_min" in plan(keys.deduplicate_by_key(valid_df))


def test_checkpoint_df_uses_reliable_checkpointing(spark):
    df = checkpoint_df(spark.range(10).agg(count("*")))
    assert df._jdf.queryExecution().logical().rdd().getCheckpointFile().isDefined()


def test_small_batches_share_one_broadcast_limit(spark, lake, configure, shuffled):
    configure(BROADCAST_BYTES.setting, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    update_rows = (
        update(n, f"2023-0{n}-01", trip(tip_amount=float(n))) for n in (2, 3, 4)
    )
    with shuffled() as metrics:
        merge_log_df = merge_deliveries(lake.silver, updates(spark, *update_rows))
    assert sorted(merge_log_df.select("table_rows", "tip_sum").collect()) == [
        (1, 2),
        (1, 3),
        (1, 4),
    ]
    assert not any(
        "BroadcastHashJoin [row_id" in plan_text for plan_text in metrics.plans
    )
