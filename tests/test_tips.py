"""Tests for tip features, saved models, training and scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from farehouse.errors import MissingFeaturesError, MissingArtifactError
from farehouse.gold.jobs import build_gold
from farehouse.silver.duckdb_sql import TARGET_YEAR_SILVER
from farehouse.tips import baselines, duckdb_sql, evaluation, queries
from farehouse.tips.features import FEATURES, Enricher, prior_month_features
from farehouse.tips.models import load_tree_model
from farehouse.tips.refresh import watch_model
from farehouse.tips.registry import ModelRegistry
from tests.compare import assert_matches_sql, assert_same_rows, create_duckdb_connection
from tests.rows import (
    MODEL_INPUTS_SCHEMA,
    MODEL_NODES_SCHEMA,
    make_dataframe,
    silver,
    make_decision_stump,
    trip,
)


@pytest.fixture
def model_tables(spark):
    """Version 1 predicts 20 for card payments, else 0; version 2 requires a missing feature."""
    inputs = [(1, 0, "payment_type"), (1, 1, "speed_mph"), (2, 0, "Speed_mph")]
    nodes = make_decision_stump(
        1, 0, 0, 1.0, 40.0, 0.0, weight=0.5
    ) + make_decision_stump(2, 0, 0, 1.0, 1.0, 2.0)
    return make_dataframe(spark, MODEL_INPUTS_SCHEMA, inputs), make_dataframe(
        spark, MODEL_NODES_SCHEMA, nodes
    )


@pytest.fixture
def registry(lake, model_tables):
    model_registry = ModelRegistry(lake)
    model_registry.import_tables(*model_tables)
    model_registry.promote(1)
    return model_registry


@pytest.fixture(scope="module")
def year(larger_data_dir):
    return load_target_year(larger_data_dir)


def load_target_year(data_dir):
    """Query DuckDB for the months, tips and design matrix of the target year's valid trips."""
    sql = f"""SELECT pickup_month, tip_pct, 1, fare_amount, trip_distance, trip_duration_minutes,
              passenger_count, coalesce(payment_type = 1, false), coalesce(is_airport_trip, 0)
              FROM ({TARGET_YEAR_SILVER})"""
    data = np.array(create_duckdb_connection(data_dir).sql(sql).fetchall(), dtype=float)
    return data[:, 0], data[:, 1], data[:, 2:]


def compute_mean_baseline(year_data, first_test_month, last_test_month=12):
    months, tips, _ = year_data
    y_train = tips[months < first_test_month]
    y_test = tips[(months >= first_test_month) & (months <= last_test_month)]
    return (
        len(y_train),
        len(y_test),
        pytest.approx(np.abs(y_test - y_train.mean()).mean()),
    )


def make_card_and_cash_trips(month, card_tip):
    rng = random.Random(month)
    return [
        trip(f"2023-{month:02d}-10", 100 + n, payment_type=1 + n % 2, tip_amount=tip)
        for n in range(200)
        for tip in [0.0 if n % 2 else card_tip + rng.randint(-10, 10) / 100]
    ]


def test_unknown_zone_keeps_row_with_null_zone_features(spark):
    trips_df = silver(
        spark, trip(ratecodeid=2), trip(fare_amount=20.0), trip(pulocationid=None)
    )
    features_df = Enricher.from_trips(trips_df).feature_rows(trips_df)
    assert features_df.columns == ["row_id", "tip_pct", *FEATURES]
    assert_same_rows(
        features_df.select("g_avg_fare_hour", "g_avg_fare_loc", "is_airport_trip"),
        [(13.3333, 15.0, 0.5), (13.3333, 15.0, 0.5), (13.3333, None, None)],
    )


def test_prior_month_features_do_not_leak_current_month(spark):
    fares = {
        "2019-06-01": 1000.0,
        "2022-06-01": 2.0,
        "2023-01-01": 4.0,
        "2023-12-01": 8.0,
    }
    trips_df = silver(
        spark, *(trip(day, fare_amount=fare) for day, fare in fares.items())
    )
    features_df = prior_month_features(trips_df).select(
        "tip_pct", "zone_trips", "g_avg_fare_loc"
    )
    assert_same_rows(features_df, [(50.0, 1, 2.0), (25.0, 2, 3.0)])


def test_tree_split_routes_threshold_value_left_and_null_right(spark, model_tables):
    df = make_dataframe(
        spark, "payment_type double, speed_mph double", [(1, 0), (1.1, 0), (None, 0)]
    )
    predictions_df = load_tree_model(*model_tables, 1).predict(df).drop("speed_mph")
    assert_same_rows(predictions_df, [(1.0, 20.0), (1.1, 0.0), (None, 0.0)])
    with pytest.raises(MissingFeaturesError, match="Speed_mph"):
        load_tree_model(*model_tables, 2).predict(df)


def test_predict_supports_hundreds_of_trees(spark):
    nodes = [
        node
        for tree in range(300)
        for node in make_decision_stump(1, tree, 0, float(tree), 1.0, 0.0)
    ]
    inputs_df = make_dataframe(spark, MODEL_INPUTS_SCHEMA, [(1, 0, "x")])
    model = load_tree_model(
        inputs_df, make_dataframe(spark, MODEL_NODES_SCHEMA, nodes), 1
    )
    df = spark.range(3).select((col("id") * 100.0).alias("x"))
    assert_same_rows(model.predict(df), [(0.0, 300.0), (100.0, 200.0), (200.0, 100.0)])


def test_ablation_changes_error_only_for_features_used_in_splits(spark, model_tables):
    model = load_tree_model(*model_tables, 1)
    schema = "tip_pct double, payment_type double"
    df = make_dataframe(spark, f"{schema}, speed_mph double", [(20, 1, 5), (0, 2, 9)])
    assert_same_rows(
        evaluation.feature_reliance(model, df),
        [("payment_type", 1, 0.0, math.sqrt(200)), ("speed_mph", 0, 0.0, 0.0)],
    )


def test_registry_rejects_duplicate_unknown_and_incompatible_versions(
    registry, model_tables
):
    with pytest.raises(ValueError, match="exist already"):
        registry.import_tables(*model_tables)
    with pytest.raises(MissingArtifactError):
        registry.promote(7)
    with pytest.raises(MissingFeaturesError):
        registry.promote(2)
    assert registry.in_use() == 1


def test_linear_baseline_matches_numpy_least_squares(spark, either_dir):
    months, tips, design_matrix = load_target_year(either_dir)
    train_mask = months < 11
    coefficients = np.linalg.lstsq(design_matrix[train_mask], tips[train_mask])[0]
    rmse = math.sqrt(
        ((design_matrix[~train_mask] @ coefficients - tips[~train_mask]) ** 2).mean()
    )
    actual_rows = queries.tip_linear_baseline(spark, either_dir).collect()
    assert [row.coefficient for row in actual_rows] == pytest.approx(
        coefficients, rel=1e-6
    )
    assert actual_rows[0][2:] == (
        train_mask.sum(),
        (~train_mask).sum(),
        pytest.approx(rmse),
    )


def test_linear_baseline_handles_constant_features(spark):
    trips = [
        trip(f"2023-{m}-01", payment_type=p, tip_amount=p)
        for m in (10, 11)
        for p in (1, 2)
    ]
    result = baselines.linear_baseline(silver(spark, *trips)).first()
    assert result.test_rmse == pytest.approx(0, abs=1e-6)


def test_model_refresh_scores_each_trip_once(spark, odd_dir):
    log_df = queries.tip_model_refresh(spark, odd_dir).select(
        "pickup_month", "scored_rows"
    )
    assert dict(log_df.collect()) == Counter(load_target_year(odd_dir)[0])


def test_model_refresh_keeps_model_when_error_is_stable(spark, data_dir, duck):
    log_df = queries.tip_model_refresh(spark, data_dir)
    errors_df = log_df.select("pickup_month", "scored_rows", "mae")
    assert_matches_sql(errors_df, duck, duckdb_sql.POINT_IN_TIME_ERRORS)
    assert [row.action for row in log_df.collect()] == ["baseline", *["kept"] * 11]
