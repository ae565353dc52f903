"""Tests for Hilbert curve indexing and sharding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, shiftright

from farehouse.llm import queries
from farehouse.llm.hilbert import hilbert_index
from farehouse.llm.sharding import (
    assign_shards,
    read_shards,
    shard_bounds,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.rows import make_dataframe

DOCUMENT_WITH_METADATA_SCHEMA = (
    "doc_id bigint, text string, source string, weight double"
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows)
    assert max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    indexes = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indexes == sorted(indexes)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    grid_df = spark.range(2 ** (dimensions * bits)).select(
        hilbert_index(coords, bits), *coords
    )
    path = np.array(sorted(grid_df.collect()))
    assert path[:, 0].tolist() == list(range(len(path)))
    assert (abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_sharding_balances_edge_cases_and_skew_regardless_of_partitioning(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    choices = EDGE_CASE_TEXTS, [None, "", "é"], [None, float("nan"), -1.5, 0.0, 1e300]
    rows = [(n, *map(random.Random(n).choice, choices)) for n in range(60)]
    rows += [(n, "copy", "hot", 1.0) for n in range(60, 100)]
    rows += [*rows[:3], (None, "x" * 10**6, None, None)]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_WITH_METADATA_SCHEMA, rows),
        "Shard",
        "rank",
        "row",
        "_place",
    )
    sharded_rows = assign_shards(docs_df, ["source", "weight"], 7).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    assert_same_rows(
        [row[:5] for row in sharded_rows], [(*row, "theirs") for row in rows]
    )
    assert_same_rows(
        assign_shards(docs_df.repartition(5), ["source", "weight"], 7), sharded_rows
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    docs_df = make_dataframe(
        spark,
        DOCUMENT_WITH_METADATA_SCHEMA,
        [(n, None, None, None) for n in range(count)],
    )
    assert_shards_balanced_and_contiguous(
        assign_shards(docs_df, ["source"], 5).collect(), 5
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    day_expr = "date_from_unix_date(int(id div 32)) AS day"
    grid_df = spark.range(1024).selectExpr("id AS doc_id", "id % 32 AS x", day_expr)
    sharded_df = assign_shards(grid_df, ["x", "day"], 16)
    bounds = shard_bounds(sharded_df, ["x", "day"]).collect()
    for name in ("x", "day"):
        assert set(
            Counter((row.lowest[name], row.highest[name]) for row in bounds).values()
        ) == {4}
    write_shards(sharded_df, ["x", "day"], str(tmp_path))
    filtered_df = read_shards(spark, str(tmp_path), {"x": (3, 9)})
    assert_same_rows(
        filtered_df.select(grid_df.columns), grid_df.filter("x BETWEEN 3 AND 9")
    )


def test_hilbert_shards_query_assigns_all_documents_without_python_udfs(
    spark, data_dir, duck, capsys
):
    result_df = queries.hilbert_shards(spark, data_dir)
    rows = result_df.collect()
    texts = duck.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    assert_shards_balanced_and_contiguous(rows, 24)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_hilbert_shards_query_computes_size_and_checksum_after_sharding(
    spark, data_dir, duck, monkeypatch
):
    # Simulate text corruption during sharding.
    def assign_shards_and_corrupt(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn(
            "text", concat("text", lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_corrupt)
    result_df = queries.hilbert_shards(spark, data_dir).select(
        "doc_id", "size", "text_crc32"
    )
    texts = duck.sql("SELECT doc_id, encode(text || '!') FROM documents").fetchall()
    assert_same_rows(
        result_df, [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    )
