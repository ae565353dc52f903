"""Tests for interoperability: externally written silver tables and plain Parquet exports."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farehouse.errors import RowCountMismatchError, JobError
from farehouse.gold.jobs import build_gold, update_gold
from farehouse.silver import exchange
from farehouse.silver.merge import merge_updates
from farehouse.silver.schema import SILVER_COLUMNS
from farehouse.sources.table import Table
from tests.compare import assert_same_rows
from tests.rows import silver, trip, update, updates

TRIPS = trip(), trip(), trip("2023-02-01"), trip("2023-03-01")


@pytest.fixture
def foreign(spark, lake, tmp_path):
    """Return a lake whose silver table is plain partitioned Parquet at an external location."""
    path = str(tmp_path / "their trips")
    silver(spark, *TRIPS).write.partitionBy("pickup_month").parquet(path)
    return replace(lake, silver_root=path)


def make_trip_updates(spark):
    updated_trip = trip(tip_amount=5.0)
    new_trip = trip("2023-04-01", tip_amount=7.0)
    return updates(
        spark, update(1, "2023-05-01", updated_trip), update(2, "2023-05-01", new_trip)
    )


def select_tips(df):
    return df.select("pickup_month", "tip_amount")


def test_merge_converts_plain_parquet_table_without_losing_rows(spark, foreign):
    for _ in range(2):
        merge_updates(foreign.silver, make_trip_updates(spark))
    expected = [(1, 5.0), (1, 5.0), (2, 2.0), (3, 2.0), (4, 7.0)]
    assert_same_rows(select_tips(foreign.silver.read()), expected)
    assert "pickup_month=2" in foreign.silver.current().parts


def test_unpartitioned_parquet_supports_read_and_merge(spark, lake):
    silver(spark, *TRIPS).write.parquet(lake.silver.path)
    merge_updates(lake.silver, make_trip_updates(spark))
    assert lake.silver.read().agg(count("*"), F.sum("tip_amount")).first() == (5, 21.0)


def test_differently_partitioned_table_fails_merge_but_can_be_imported(
    spark, lake, tmp_path
):
    external_table = Table(spark, str(tmp_path / "by_vendor"))
    silver(spark, *TRIPS).write.partitionBy("vendor_id").parquet(external_table.path)
    with pytest.raises(JobError, match="vendor_id"):
        merge_updates(external_table, make_trip_updates(spark))
    exchange.import_silver(lake, external_table.read())
    compared_columns = SILVER_COLUMNS[:-1]
    assert_same_rows(
        lake.silver.read().select(*compared_columns),
        silver(spark, *TRIPS).select(*compared_columns),
    )


@pytest.mark.parametrize("name", ["notes.txt", "_delta_log"])
def test_path_with_unrecognized_files_is_not_treated_as_empty(spark, foreign, name):
    Path(
        foreign.silver.path, "" if name[0] == "_" else "pickup_month=1", name
    ).write_text("other")
    with pytest.raises(JobError):
        merge_updates(foreign.silver, make_trip_updates(spark))
    assert not Path(foreign.silver.path, "_versions").exists()


def test_export_contains_only_current_snapshot(spark, lake, tmp_path):
    path = f"{tmp_path}/out"
    lake.silver.overwrite(silver(spark, trip("2023-06-01")))
    exchange.export_silver(lake, path)
    lake.silver.overwrite(silver(spark, trip()))
    merge_updates(lake.silver, make_trip_updates(spark), track_versions=True)
    snapshot_before = lake.silver.current()
    assert exchange.export_silver(lake, path) == 2
    exported = duckdb.sql(
        f"FROM read_parquet('{path}/**/*.parquet', hive_partitioning = true)"
    )
    assert sorted(exported.columns) == sorted(SILVER_COLUMNS)
    assert_same_rows(
        exported.select("pickup_month, tip_amount").fetchall(), [(1, 5.0), (4, 7.0)]
    )
    assert lake.silver.current() == snapshot_before


def test_empty_export_preserves_columns(spark, lake, tmp_path):
    lake.silver.overwrite(silver(spark))
    assert exchange.export_silver(lake, f"{tmp_path}/out") == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/out").columns) == sorted(
        SILVER_COLUMNS
    )


def test_failed_export_preserves_previous_export(spark, foreign, tmp_path, monkeypatch):
    def raise_count_mismatch(*_args):
        raise RowCountMismatchError("made to differ")

    exchange.export_silver(foreign, f"{tmp_path}/out")
    merge_updates(foreign.silver, make_trip_updates(spark))
    monkeypatch.setattr(exchange, "require_equal", raise_count_mismatch)
    with pytest.raises(RowCountMismatchError):
        exchange.export_silver(foreign, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_export_rejects_paths_overlapping_other_data(spark, foreign, tmp_path):
    silver_path = foreign.silver.path
    zones_table = foreign.zones
    zones_table.overwrite(spark.range(1))
    for path in (
        silver_path,
        f"file:{silver_path}/inside",
        str(tmp_path),
        zones_table.path,
    ):
        with pytest.raises(JobError):
            exchange.export_silver(foreign, path)
