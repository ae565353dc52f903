"""Entry points that run the tip model jobs and evaluations on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.defaults import ACTIVE_MODEL_VERSION, TARGET_YEAR
from farehouse.gold.jobs import build_gold
from farehouse.gold.marts import HOURLY, LOCATION
from farehouse.lake import Lake
from farehouse.silver.periods import picked_up_in
from farehouse.silver.queries import lake_with_silver, silver_trips
from farehouse.sources.datasets import read_dataset, read_datasets
from farehouse.tips import baselines, evaluation, features
from farehouse.tips.models import TreeModel, load_tree_model, load_tree_models
from farehouse.tips.refresh import watch_model
from farehouse.tips.registry import ModelRegistry


def _read_model_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_datasets(spark, data_dir, "tip_model_inputs", "tip_model_nodes")


def import_models(
    lake: Lake, data_dir: str, active_version: int = ACTIVE_MODEL_VERSION
) -> ModelRegistry:
    """Import the source models into the lake's registry and promote `active_version`."""
    registry = ModelRegistry(lake)
    registry.import_tables(*_read_model_tables(lake.spark, data_dir))
    registry.promote(active_version)
    return registry


def load_active_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the active model version from the source tables."""
    return load_tree_model(*_read_model_tables(spark, data_dir), ACTIVE_MODEL_VERSION)


def _build_feature_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    silver_df = silver_trips(spark, data_dir)
    trips_df = silver_df.filter(picked_up_in(TARGET_YEAR))
    return features.Enricher.from_trips(silver_df).feature_rows(trips_df, extra_columns)


def tip_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target year's trips with the 21 features available to the tip model."""
    return _build_feature_rows(spark, data_dir)


def tip_features_prior_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target year's trips with leakage-free hour and zone averages from prior months."""
    return features.prior_month_features(silver_trips(spark, data_dir))


def model_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved model's expected features against the supplied features."""
    inputs_df = read_dataset(spark, data_dir, "tip_model_inputs")
    return features.check_model_inputs(inputs_df, _build_feature_rows(spark, data_dir))


def score_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's errors overall and by month, hour, payment type and pickup zone."""
    features_df = _build_feature_rows(spark, data_dir, "pickup_month")
    return evaluation.errors_by_segment(
        load_active_model(spark, data_dir).predict(features_df)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted tip percentage per prediction band for the active model."""
    scored_df = load_active_model(spark, data_dir).predict(
        _build_feature_rows(spark, data_dir)
    )
    return evaluation.calibration(scored_df)


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all saved models on the same trips, flagging the best and any that lack features."""
    models = load_tree_models(*_read_model_tables(spark, data_dir))
    return evaluation.compare_models(models, _build_feature_rows(spark, data_dir))


def score_error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's error metrics after each additional tree."""
    model = load_active_model(spark, data_dir)
    return evaluation.errors_by_tree_count(model, _build_feature_rows(spark, data_dir))


def saved_model_feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's RMSE with each feature in turn replaced by its mean."""
    model = load_active_model(spark, data_dir)
    return evaluation.feature_reliance(model, _build_feature_rows(spark, data_dir))


def score_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the active model's monthly RMSE using marts with and without the scored trips."""
    return evaluation.leakage(
        load_active_model(spark, data_dir), silver_trips(spark, data_dir)
    )


def tip_mart_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the overall, hourly and zone average baselines on the held-out months."""
    return baselines.mart_baselines(silver_trips(spark, data_dir))


def tip_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the additive effects of payment type, pickup zone and hour on the tip percentage."""
    return baselines.fit_additive_effects(silver_trips(spark, data_dir))


def tip_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear tip model and return its coefficients and its error on the held-out months."""
    return baselines.linear_baseline(silver_trips(spark, data_dir))


def tip_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the active model monthly, retraining on degradation and promoting on improvement."""
    return watch_model(
        silver_trips(spark, data_dir), import_models(Lake.scratch(spark), data_dir)
    )
