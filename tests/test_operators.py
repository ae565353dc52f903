"""Tests for DataFrame operators, checked against brute-force results on small inputs."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    md5,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType

from farehouse.limits import HOT_KEY_ROWS, KEY_FILTER_WORDS
from farehouse.operators.conform import TargetColumn, TargetSchema
from farehouse.operators.frames import aggregate_grouping_sets
from farehouse.operators.joins import (
    join_null_safe,
    left_join_salted,
    estimate_size_bytes,
)
from farehouse.operators.key_filter import KeyFilter
from farehouse.operators.ranking import (
    quantile_position,
    filter_top_n_candidates,
    top_n_per_group,
    values_at_positions,
)
from farehouse.operators.rules import Rule, RuleSet
from farehouse.operators.sampling import hash_samples, random_sample
from farehouse.operators.upsert import match_keys, unmatched, update_matched
from tests.compare import assert_same_rows
from tests.rows import make_dataframe

TARGET = TargetSchema(
    (TargetColumn("id", IntegerType(), ("raw_id",)), TargetColumn("fee", DoubleType()))
)
RULES = RuleSet((Rule("a_known", "a IS NOT NULL"), Rule("positive", "a > 0 OR b > 0")))


def test_conform_ignores_case_order_and_unknown_columns(spark):
    source_dfs = [
        make_dataframe(
            spark, "FEE int, `odd.name` string, Raw_Id double", [(3, "x", 1.7)]
        ),
        make_dataframe(spark, "raw_id bigint", [(2**40,), (5,)]),
    ]
    union_df = TARGET.unite(source_dfs)
    assert union_df.dtypes == [("id", "int"), ("fee", "double")]
    assert_same_rows(union_df, [(1, 3.0), (None, None), (5, None)])


def test_conform_rejects_ambiguous_source_columns(spark):
    with pytest.raises(ValueError, match="all match fee"):
        TARGET.conform(make_dataframe(spark, "fee double, Fee double", [(1.0, 2.0)]))


def test_losses_distinguish_missing_columns_nulls_failed_casts_and_truncation(spark):
    df = make_dataframe(
        spark, "raw_id double", [(1.0,), (1.5,), (math.nan,), (1e30,), (None,)]
    )
    expected = [("id", 5, False, 1, 2, 1), ("fee", 5, True, 5, 0, 0)]
    assert_same_rows(TARGET.losses([df], []), expected)


def test_rules_split_valid_and_invalid_rows_with_failure_reasons(spark):
    df = make_dataframe(
        spark, "a int, b int", [(1, None), (None, 1), (None, None), (0, 0)]
    )
    assert_same_rows(df.filter(RULES.passes()), [(1, None)])
    assert_same_rows(
        df.filter(RULES.fails()).select(RULES.first_failure(), RULES.all_failures()),
        [
            ("a_known", "a_known"),
            ("a_known", "a_known,positive"),
            ("positive", "positive"),
        ],
    )
    assert_same_rows(
        RULES.funnel(df),
        [(1, "a_known", 4, 2, 2, 2, 1), (2, "positive", 2, 1, 1, 2, 1)],
    )


def test_funnel_lists_every_rule_for_empty_input(spark):
    funnel_df = RULES.funnel(make_dataframe(spark, "a int, b int", []))
    assert_same_rows(
        funnel_df, [(1, "a_known", 0, 0, 0, 0, 0), (2, "positive", 0, 0, 0, 0, 0)]
    )


def test_grouping_sets_distinguish_null_keys_from_subtotals(spark):
    df = make_dataframe(spark, "a int, b int", [(None, 1), (None, None)])
    grouping_sets = {"all": (), "by_a": ("a",), "by_b": ("b",)}
    assert_same_rows(
        aggregate_grouping_sets(df, grouping_sets, count("*")).drop("a"),
        [(None, "all", 2), (None, "by_a", 2), (None, "by_b", 1), (1, "by_b", 1)],
    )


@pytest.mark.parametrize("resolution", [1, 64])
def test_values_at_positions_are_exact(spark, resolution):
    rng = random.Random(2)
    rows = [(rng.choice((1, 2, None)), rng.gauss(0, 1) ** 5) for _ in range(900)]
    rows += [(1, 0.0)] * 500 + [(3, -7.0)]
    values_by_key = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(value)
    positions = {
        "first": lit(1),
        "middle": quantile_position(1, 2),
        "tail": quantile_position(9, 10),
    }
    df = make_dataframe(spark, "k int, v double", rows)
    assert_same_rows(
        values_at_positions(df, ["k"], "v", positions, resolution=resolution),
        [
            (key, len(v), v[0], v[(len(v) - 1) // 2], v[(9 * len(v) - 1) // 10])
            for key, v in values_by_key.items()
        ],
    )


def test_top_n_prefilter_keeps_top_rows_and_prunes_most_others(spark):
    rows = (
        [(1, value) for value in range(2000)] + [(1, 1999)] * 2 + [(None, 4), (None, 4)]
    )
    candidates_df = filter_top_n_candidates(
        make_dataframe(spark, "k int, v int", rows), ["k"], ["v"], 4
    )
    assert candidates_df.count() < 30
    assert_same_rows(
        top_n_per_group(candidates_df, ["k"], [desc("v")], 4),
        [
            (1, 1999, 1),
            (1, 1999, 2),
            (1, 1999, 3),
            (1, 1998, 4),
            (None, 4, 1),
            (None, 4, 2),
        ],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_dataframe(spark, "k int, a int", [(None, 1), (2, 2)])
    right_df = make_dataframe(spark, "k int, b int", [(None, 9)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["k"], "left"), [(None, 1, 9), (2, 2, None)]
    )


def test_size_estimate_includes_string_bytes(spark):
    df = make_dataframe(spark, "k int, text string", [(1, "é" * 5000), (2, None)])
    assert df.agg(estimate_size_bytes(df.schema)).first()[0] == 10_000 + 2 * (
        40 + 2 * 8
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, configure):
    configure(HOT_KEY_ROWS.setting, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left_df = spark.range(3000, numPartitions=1).withColumn(
        "k", expr("if(id % 3 = 0, 0, id)")
    )
    right_df = make_dataframe(
        spark, "k bigint, v string", [(0, "hot"), (1, "cold"), (-1, "unmatched")]
    )
    joined_df = left_join_salted(left_df, right_df, "k")
    assert_same_rows(joined_df, left_df.join(right_df, "k", "left"))
    key_partitions = joined_df.select("k", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        < 700
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_preserves_duplicates_and_applies_null_updates(spark, broadcast):
    target_df = make_dataframe(
        spark, "k int, v string", [(1, "old"), (2, "old"), (2, "other")]
    )
    source_df = make_dataframe(
        spark, "k int, v string, extra int", [(2, None, 7), (3, "new", 8)]
    )
    updated_df = update_matched(target_df, source_df, "k", broadcast=broadcast)
    assert_same_rows(updated_df, [(1, "old", None), (2, None, 7), (2, None, 7)])
    matches_df = match_keys(target_df, source_df, "k", broadcast=broadcast)
    assert_same_rows(
        matches_df.groupBy("k", "is_outdated").sum("copies"), [(2, True, 2)]
    )
    assert_same_rows(
        unmatched(matches_df, source_df, "k", broadcast=broadcast), [(3, "new", 8)]
    )


@pytest.mark.parametrize(("words", "most_strangers"), [(2**20, 200), (8, 19_000)])
def test_key_filter_has_no_false_negatives(spark, configure, words, most_strangers):
    configure(KEY_FILTER_WORDS.setting, words)
    df = spark.range(20_000)
    key_hash = xxhash64("id")
    key_filter = KeyFilter.of(spark.range(1000), key_hash)
    candidate_keys = {key for (key,) in key_filter.candidates(df, key_hash).collect()}
    assert candidate_keys >= set(range(1000))
    assert len(candidate_keys) - 1000 <= most_strangers
    assert key_filter.strangers(df, key_hash).count() == 20_000 - len(candidate_keys)


def test_update_matched_applies_only_higher_versions(spark):
    schema = "k int, v string, version int"
    target_df = make_dataframe(
        spark, schema, [(1, "old", None), (2, "old", 5), (3, "old", 5), (4, "old", 5)]
    )
    source_df = make_dataframe(
        spark, schema, [(1, "new", 1), (2, "new", 4), (3, "new", 5), (4, "new", 6)]
    )
    merged_df = update_matched(
        target_df, source_df, "k", version=["version"], broadcast=True
    )
    assert_same_rows(
        merged_df.select("k", "v"), [(1, "new"), (2, "old"), (3, "old"), (4, "new")]
    )


def test_random_sample_approximates_target_size_or_returns_all_rows(spark):
    df = spark.range(20_000)
    sampled_ids = [row_id for (row_id,) in random_sample(df, 1000, seed=42).collect()]
    assert (
        len(set(sampled_ids))
        == len(sampled_ids)
        == pytest.approx(1000, abs=5 * math.sqrt(1000))
    )
    assert random_sample(df, 20_000, seed=42).count() == 20_000
    assert random_sample(df.limit(0), 10, seed=42).count() == 0


def test_hash_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(4000).select(
        md5((col("id") % 2000).cast("string")).alias("digest")
    )
    samples = hash_samples(df, "digest", [400, 100]).collect()
    assert_same_rows(hash_samples(df.repartition(7), "digest", [400, 100]), samples)
    large_sample, small_sample = (
        Counter(d for target, d in samples if target == size) for size in (400, 100)
    )
    assert small_sample.keys() < large_sample.keys()
    assert set(large_sample.values()) == {2}
