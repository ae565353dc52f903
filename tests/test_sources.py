"""Tests for storage: versioned tables, monthly partitions, warehouses and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from farehouse.errors import MissingArtifactError, UnreadableMonthsError
from farehouse.scratch import get_shared_folder, temporary_copy
from farehouse.sources.monthly_folders import folder_name
from farehouse.sources.storage import Journal
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_dataframe,
    write_parquet_file,
)

ROW_SCHEMA = "k int, part int, v string"


@pytest.fixture
def table(spark, lake):
    target_table = lake.table("rows", "part")
    target_table.overwrite(
        make_dataframe(
            spark, ROW_SCHEMA, [(1, 1, "a"), (2, 2, "b"), (2, 2, "b"), (3, None, "c")]
        )
    )
    return target_table


def refuse(_written_df):
    raise RuntimeError("refused")


def test_table_loads_from_path_alone(spark, table):
    loaded_table = Table(spark, table.path)
    assert list(loaded_table.current().partition_by) == ["part"]
    assert loaded_table.read().dtypes == [
        ("k", "int"),
        ("part", "int"),
        ("v", "string"),
    ]
    assert_same_rows(
        loaded_table.read(loaded_table.parts_of([(None,)])), [(3, None, "c")]
    )


def test_reading_missing_table_fails(lake):
    assert not lake.silver.exists()
    with pytest.raises(MissingArtifactError):
        lake.silver.read()


def test_overwrite_replaces_partitions_and_schema_with_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_dataframe(spark, "part int, v double", [(9, 0.5)]))
    assert_same_rows(table.read(), [(9, 0.5)])
    assert snapshot_df.count() == 4
    assert len(table.superseded_paths()) == 1


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(make_dataframe(spark, ROW_SCHEMA, []))
    assert table.read().columns == ["k", "part", "v"]
    assert table.read().isEmpty()


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(make_dataframe(spark, "k int, part int, extra int", [(4, 1, 7)]))
    assert_same_rows(
        table.read().filter("part = 1"), [(1, 1, "a", None), (4, 1, None, 7)]
    )
    with pytest.raises(ValueError, match="only an overwrite"):
        table.append(make_dataframe(spark, "k string, part int", [("x", 1)]))


def test_failed_check_leaves_data_and_metadata_unchanged(spark, table):
    snapshot_before = table.current()
    with pytest.raises(RuntimeError, match="refused"):
        table.overwrite(
            make_dataframe(spark, ROW_SCHEMA, [(9, 9, "z")]),
            notes={"seen": 1},
            check=refuse,
        )
    assert Table(spark, table.path).current() == snapshot_before


def test_conflicting_concurrent_commit_fails_without_data_loss(spark, table):
    def commit_concurrent_write(_written_df):
        Table(spark, table.path).append(
            make_dataframe(spark, ROW_SCHEMA, [(8, 8, "first")])
        )

    with pytest.raises(FileExistsError):
        table.append(
            make_dataframe(spark, ROW_SCHEMA, [(9, 9, "second")]),
            check=commit_concurrent_write,
        )
    assert_same_rows(table.read().filter("k > 3"), [(8, 8, "first")])


def test_legacy_manifest_listing_only_folders_is_readable(spark, table):
    version, manifest = (journal := Journal(spark, f"{table.path}/_versions")).latest()
    folders = [part.removeprefix("_data/") for part in manifest["parts"]]
    legacy_manifest = {
        name: value for name, value in manifest.items() if name != "parts"
    }
    journal.write(version + 1, legacy_manifest | {"folders": folders})
    assert table.read().count() == 4


def test_journal_entries_are_immutable(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    journal.write(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "first"})


def test_reingesting_month_overwrites_only_its_partition(spark, lake):
    lake.bronze.land(
        make_dataframe(spark, "v int, file_month date", [(1, JANUARY), (2, FEBRUARY)])
    )
    lake.bronze.land(
        make_dataframe(spark, "v string, file_month date", [("two", FEBRUARY)])
    )
    january_df, february_df = lake.bronze.read().layouts
    assert_same_rows(january_df, [(1, JANUARY)])
    assert_same_rows(february_df, [("two", FEBRUARY)])


def test_missing_and_corrupt_months_are_reported_without_affecting_others(lake):
    root = Path(lake.bronze.root)
    for month in (JANUARY, MARCH, APRIL):
        write_parquet_file(
            root / folder_name(month) / "a.parquet", "v int", [(month.month,)]
        )
    # Write a deliberately corrupt test file next to a valid one.
    (root / folder_name(MARCH) / "b.parquet").write_text("this is not Parquet")
    read_result = lake.bronze.read()
    assert [status.status for status in read_result.statuses] == [
        "ok",
        "missing",
        "unreadable",
        "ok",
    ]
    assert "b.parquet" in read_result.statuses[2].reason
    (readable_df,) = read_result.require_any().layouts
    assert_same_rows(readable_df, [(1, JANUARY), (4, APRIL)])
    with pytest.raises(UnreadableMonthsError, match="2023-02.*2023-03"):
        read_result.require_all()
    with pytest.raises(UnreadableMonthsError):
        lake.bronze.read([FEBRUARY, MARCH]).require_any()


def test_month_with_conflicting_types_is_readable_unless_a_file_is_corrupt(lake):
    root = Path(lake.bronze.root)
    (root / folder_name(JANUARY)).mkdir(parents=True)
    for month in (FEBRUARY, MARCH):
        write_parquet_file(root / folder_name(month) / "a.parquet", "v int", [(1,)])
        write_parquet_file(
            root / folder_name(month) / "b.parquet", "V string, w int", [("one", 2)]
        )
    # Write a deliberately corrupt test file.
    (root / folder_name(MARCH) / "c.parquet").write_text("this is not Parquet")
    read_result = lake.bronze.read()
    assert [status.status for status in read_result.statuses] == [
        "unreadable",
        "ok",
        "unreadable",
    ]
    assert list(read_result.skipped) == ["2023-01", "2023-03"]
    assert [df.count() for df in read_result.layouts] == [1, 1]
    (month_df,) = read_result.whole_months
    assert_same_rows(month_df.select("v", "w"), [("1", None), ("one", 2)])


def test_cluster_failure_is_not_treated_as_unreadable_month(lake, monkeypatch):
    def raise_executor_lost(*_args, **_kwargs):
        raise PySparkException("Job aborted due to stage failure: ExecutorLostFailure")

    write_parquet_file(
        Path(lake.bronze.root, folder_name(JANUARY), "a.parquet"), "v int", [(1,)]
    )
    monkeypatch.setattr(DataFrameReader, "parquet", raise_executor_lost)
    with pytest.raises(PySparkException, match="ExecutorLostFailure"):
        lake.bronze.read()


def test_warehouse_replaces_table_through_any_connector(spark, tmp_path):
    warehouse = Warehouse.in_folder(str(tmp_path), "orc")
    warehouse.replace("t", spark.range(5))
    warehouse.replace("t", spark.range(1).select(lit("new").alias("v")))
    assert_same_rows(warehouse.read(spark, "t"), [("new",)])


def test_warehouse_requires_table_placeholder_and_omits_options_from_repr():
    with pytest.raises(ValueError, match="table"):
        Warehouse("parquet", {"path": "everything"})
    # Dummy password used only in this test.
    assert "secret" not in repr(
        Warehouse("jdbc", {"dbtable": "{table}", "password": "secret"})
    )


def test_temporary_copy_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with temporary_copy(spark.range(3)) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
