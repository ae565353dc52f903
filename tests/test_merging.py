"""Tests for table merges: identical results for every join strategy and minimal file rewrites."""

import pytest
from pyspark.sql.functions import count

from farehouse.limits import BROADCAST_BYTES, HOT_KEY_ROWS, KEY_FILTER_WORDS
from farehouse.sources.merging import staged
from farehouse.sources.table import aggregate_by_file
from tests.compare import assert_same_rows
from tests.event_log import measured_shuffles
from tests.rows import make_dataframe

ROW_SCHEMA = "k int, part int, v string"
EXISTING_ROWS = [(1, 1, "a"), (2, 2, "b"), (2, 2, "b"), (3, None, "c")]


@pytest.fixture(params=["broadcast", "filtered", "saturated"])
def any_plan(request, configure):
    if request.param != "broadcast":
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(BROADCAST_BYTES.setting, 0)
        configure(HOT_KEY_ROWS.setting, 1)
    if request.param == "saturated":
        configure(KEY_FILTER_WORDS.setting, 1)


@pytest.fixture
def table(spark, lake):
    target_table = lake.table("rows", "part")
    target_table.overwrite(make_dataframe(spark, ROW_SCHEMA, EXISTING_ROWS))
    return target_table


@pytest.fixture
def eight_files(spark, lake):
    """Return a single-partition table with keys 0 to 79, ten per file."""
    target_table = lake.table("rows", "part")
    df = spark.range(80, numPartitions=8).selectExpr(
        "int(id) AS k", "1 AS part", "'old' AS v"
    )
    target_table.overwrite(df, rebalance=False)
    return target_table


def get_replaced_files(table, source_df, operation):
    files_before = set(table.file_sizes())
    with staged(table, source_df, "k") as batch:
        operation(batch)
    return files_before - set(table.file_sizes())


@pytest.mark.usefixtures("any_plan")
def test_merge_updates_all_matching_rows_and_inserts_new_keys(spark, table):
    source_rows = [
        (2, 2, "BB"),
        (3, None, None),
        (4, 1, "d"),
        *((k, 5, "e") for k in range(10, 90)),
    ]
    replaced_files = get_replaced_files(
        table,
        make_dataframe(spark, ROW_SCHEMA, source_rows),
        lambda batch: batch.merge(),
    )
    assert_same_rows(table.read(), [(1, 1, "a"), (2, 2, "BB"), *source_rows])
    assert len(replaced_files) == 2


@pytest.mark.usefixtures("any_plan")
def test_single_update_rewrites_one_file_and_replay_is_noop(spark, eight_files):
    def merge_row(*row):
        source_df = make_dataframe(spark, f"{ROW_SCHEMA}, version int", [row])
        return get_replaced_files(
            eight_files, source_df, lambda batch: batch.merge(version=["version"])
        )

    matching_files = set(
        aggregate_by_file(eight_files.located().filter("k = 42"), count("*"))
    )
    assert merge_row(42, 1, "new", 2) == matching_files
    assert merge_row(42, 1, "replayed", 2) == merge_row(42, 1, "older", 1) == set()
    assert_same_rows(eight_files.read().groupBy("v").count(), [("new", 1), ("old", 79)])
    assert eight_files.superseded_paths()[0].startswith(eight_files.path)
    assert {f"{eight_files.path}/{file}" for file in matching_files} <= set(
        eight_files.superseded_paths()
    )


@pytest.mark.usefixtures("any_plan")
def test_replace_overwrites_each_key_with_its_source_rows(spark, eight_files):
    source_rows = [*((k, 1, "new") for k in range(11)), (10, 1, "twin"), (99, 2, "new")]
    source_df = make_dataframe(spark, ROW_SCHEMA, source_rows)
    assert (
        len(get_replaced_files(eight_files, source_df, lambda batch: batch.replace()))
        == 2
    )
    get_replaced_files(eight_files, source_df, lambda batch: batch.replace())
    assert_same_rows(
        eight_files.read(), [*source_rows, *((k, 1, "old") for k in range(11, 80))]
    )


def test_empty_batch_rewrites_no_files(spark, table):
    parts_before = table.current().parts
    with staged(table, make_dataframe(spark, ROW_SCHEMA, []), "k") as batch:
        batch.merge()
        batch.replace()
    assert table.current().parts == parts_before


def make_sequential_rows(spark, row_count, value_expr):
    return spark.range(row_count).selectExpr(
        "int(id) AS k", "1 AS part", f"{value_expr} AS v"
    )


def test_large_batch_shuffles_full_rows_only_once(
    spark, eight_files, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.setting, 0)
    payload_exprs = ", ".join(f"sha2(concat(id, '-{n}'), 512)" for n in range(8))
    source_df = make_sequential_rows(spark, 1000, f"concat({payload_exprs})")
    with measured_shuffles(spark, tmp_path) as metrics:
        get_replaced_files(eight_files, source_df, lambda batch: batch.merge())
    assert_same_rows(eight_files.read(), map(tuple, source_df.collect()))
    assert metrics.bytes < 1.5 * 1000 * 1024


def test_replace_shuffles_source_and_target_keys_once(spark, lake, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.setting, 0)
    target_table = lake.table("rows", "part")
    target_table.overwrite(make_sequential_rows(spark, 1001, "'old'"), rebalance=False)
    configure(KEY_FILTER_WORDS.setting, 1)
    with measured_shuffles(spark, tmp_path) as metrics:
        get_replaced_files(
            target_table,
            make_sequential_rows(spark, 1001, "'new'"),
            lambda batch: batch.replace(),
        )
    assert_same_rows(target_table.read().groupBy("v").count(), [("new", 1001)])
    assert metrics.records < 2.5 * 1001
