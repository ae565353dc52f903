"""End-to-end CLI tests, from file ingestion to reporting."""

import re

import pytest

from farehouse.cli.commands import COMMANDS
from farehouse.cli.main import main, build_parser
from farehouse.cli.reports import REPORTS, LakeReader
from farehouse.lake import Lake
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, UPDATE_FILE_SCHEMA
from farehouse.tips.registry import ModelRegistry
from tests.compare import assert_same_rows
from tests.rows import FEBRUARY, JANUARY, MARCH, trip, update, write_parquet_file


def run(lake, command):
    return main([*command.split(), "--root", lake.root])


def run_all(lake, *commands):
    for command in commands:
        assert run(lake, command) == 0, command


@pytest.fixture(scope="module")
def full_lake(spark, odd_dir, tmp_path_factory):
    """Return a lake populated by every job that the reports depend on."""
    base_dir = tmp_path_factory.mktemp("cli")
    lake = Lake(spark, str(base_dir / "lake"))
    write_parquet_file(base_dir / "inbox" / "trips.parquet", TRIP_FILE_SCHEMA, [trip()])
    run_all(
        lake,
        f"land {odd_dir}/trips_raw.parquet",
        f"land {odd_dir}/trips_raw_new.parquet",
        f"land-zones {odd_dir}/trip_zones.parquet",
        f"import-trees {odd_dir}/tip_model_inputs.parquet {odd_dir}/tip_model_nodes.parquet",
        "promote 2",
        "silver --months 2023-02",
        f"monthly --retries 0 --format orc --option path={lake.root}/orc/{{table}}",
        "sketch-months",
        f"stream windows --inbox {base_dir}/inbox",
        f"stream validate --inbox {base_dir}/inbox",
        f"stream daily-totals --inbox {base_dir}/inbox",
    )
    return lake


def test_every_command_has_help():
    assert all(name in build_parser().format_help() for name in COMMANDS)


def test_months_option_accepts_single_month_or_range():
    def parse_months(value):
        return (
            build_parser()
            .parse_args(["silver", "--root", "anywhere", "--months", value])
            .months
        )

    assert parse_months("2023-02") == [FEBRUARY]
    assert parse_months("2023-01..2023-03") == [JANUARY, FEBRUARY, MARCH]
    with pytest.raises(SystemExit):
        parse_months("2023-03..2023-01")


def test_failed_run_returns_nonzero_exit_code(lake, caplog):
    assert run(lake, "monthly --retry-delay 0") == 1
    assert "Stage silver failed; continue with --resume" in caplog.text


def test_monthly_run_publishes_to_configured_warehouse(spark, full_lake):
    assert spark.read.orc(full_lake.path("orc/gold_location_stats")).count() == 5


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_from_populated_lake(full_lake, name):
    assert REPORTS[name](LakeReader(full_lake, 2023)).collect()


def test_report_output_option_writes_parquet(spark, full_lake, tmp_path):
    run_all(full_lake, f"report cleaning-funnel --output {tmp_path}/funnel")
    assert spark.read.parquet(f"{tmp_path}/funnel").count() == 7


def test_report_is_sorted_before_row_limit_is_applied(spark, lake, monkeypatch, capsys):
    monkeypatch.setitem(REPORTS, "routes", lambda _reader: spark.range(1000, 0, -1))
    run_all(lake, "report routes --show 3")
    assert re.findall(r"\|\s*(\d+)\|", capsys.readouterr().out) == ["1", "2", "3"]


def test_silver_export_can_be_read_in_place_or_imported_by_another_lake(
    full_lake, lake, tmp_path
):
    run_all(full_lake, f"export-silver {tmp_path}/out")
    run_all(lake, f"gold --silver {tmp_path}/out", f"import-silver {tmp_path}/out")
    mart_trip_count = (
        lake.table("gold/gold_hourly_stats")
        .read()
        .groupBy()
        .sum("trip_count")
        .first()[0]
    )
    assert (
        mart_trip_count == lake.silver.read().count() == full_lake.silver.read().count()
    )


def test_silver_command_accepts_external_bronze_path(full_lake, lake):
    run_all(lake, f"silver --months 2024-01 --bronze {full_lake.bronze.root}")
    assert lake.silver.read().count() == 2


def test_silver_incremental_load_reload_and_upsert(lake, tmp_path):
    schema_without_month = TRIP_FILE_SCHEMA.removesuffix(", file_month date")
    initial_path = write_parquet_file(
        tmp_path / "first.parquet",
        schema_without_month,
        [trip(), trip(fare_amount=0.0)],
    )
    reload_path = write_parquet_file(
        tmp_path / "again.parquet", schema_without_month, [trip(), trip()]
    )
    correction = update(1, "2023-03-01", trip(tip_amount=5.0))
    updates_path = write_parquet_file(
        tmp_path / "delivery.parquet", UPDATE_FILE_SCHEMA, [correction]
    )
    run_all(
        lake,
        f"land {initial_path} --month 2023-01",
        "validate-bronze",
        "quarantine",
        "load-new-months",
        f"land {reload_path} --month 2023-01",
        "reload-month 2023-01",
        "gold-monthly",
        f"apply-delivery {updates_path} --preview keys",
        f"apply-delivery {updates_path} --preview columns",
        f"apply-delivery {updates_path}",
        "compact",
    )
    mart_df = lake.table("gold/gold_monthly_stats").read()
    assert_same_rows(mart_df.select("total_trips", "total_tips"), [(2, 10.0)])
    assert lake.quarantine.read().count() == 1


def test_train_import_and_score_pipeline(spark, lake, tmp_path):
    trips = [
        trip(f"2023-{m}-01", payment_type=p, tip_amount=p)
        for m in (10, 11)
        for p in (1, 2)
    ]
    trips_path = write_parquet_file(
        tmp_path / "trips.parquet", TRIP_FILE_SCHEMA, trips * 25
    )
    run_all(lake, f"land {trips_path}", "silver", "gold", "train --depth 1 --trees 1")
    model_path = lake.path(f"models/tip/{ModelRegistry(lake).versions()[1]['folder']}")
    run_all(
        lake,
        f"import-pipeline {model_path}",
        "promote 2",
        "watch-model 2023-11",
        "score --all",
    )
    scores_df = (
        spark.read.parquet(lake.path("scores/all_trips")).drop("row_id").distinct()
    )
    assert_same_rows(scores_df, [(10.0, 10.0), (20.0, 20.0)])
