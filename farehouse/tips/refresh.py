"""Monthly monitoring and champion/challenger retraining of the active model.

Training costs far more than scoring, so a challenger is trained only after a month with a
significant increase in error, and promoted only if it is significantly better on held-out trips.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from farehouse.defaults import SAMPLE_ROWS, TARGET_YEAR
from farehouse.functions.digests import digest_to_unit_interval
from farehouse.functions.metrics import standard_error
from farehouse.operators.frames import create_report_df
from farehouse.operators.sampling import random_sample
from farehouse.silver.periods import picked_up_in
from farehouse.tips.features import LABEL, PREDICTION, Enricher
from farehouse.tips.models import FittedModel, TipModel
from farehouse.tips.registry import ModelRegistry
from farehouse.tips.training import DEFAULT_SETTINGS, TreeSettings, fit, training_set

_REPORT_SCHEMA = (
    "pickup_month int, model_version int, scored_rows bigint, mae double, accepted_mae double, "
    "action string, test_rows bigint, champion_test_mae double, challenger_test_mae double, "
    "next_version int"
)


@dataclass(frozen=True)
class RefreshPolicy:
    """Thresholds and training settings for retraining and promotion."""

    # Fraction by which a month's MAE may exceed the accepted MAE.
    tolerance: float = 0.05
    # Significance threshold in standard errors, so noise does not trigger retraining or promotion.
    standard_errors: float = 2.0
    # Number of months to sample training data from, ending with the degraded month.
    training_months: int = 3
    sample_rows: int = SAMPLE_ROWS
    # Fraction of trips, selected by `row_id`, held out from both training and the marts.
    test_share: float = 0.25
    settings: TreeSettings = DEFAULT_SETTINGS


DEFAULT_POLICY = RefreshPolicy()


def watch_model(
    silver_df: DataFrame,
    registry: ModelRegistry,
    year: int = TARGET_YEAR,
    months: Iterable[int] = range(1, 13),
    policy: RefreshPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply the refresh policy to each month in order, returning one row per month with trips.

    `action` is 'baseline' if the active model had no accepted MAE yet, 'kept' if it has not
    degraded, and otherwise 'promoted' or 'rejected' depending on the challenger's evaluation.
    Decisions never use later months and state is stored in the registry, so calling this once per
    month gives the same results.
    """
    months = sorted(months)
    features_df = _build_point_in_time_features(silver_df, year, policy)
    monitored_df = features_df.filter(col("pickup_month").isin(months))
    champion = registry.load()
    monthly_errors = _compute_monthly_errors(champion, monitored_df)

    report_rows = []
    for month in [month for month in months if month in monthly_errors]:
        stats = monthly_errors[month]
        version = registry.in_use()
        accepted_mae = registry.accepted_mae()
        action, test_metrics = "kept", (None, None, None)
        if accepted_mae is None:
            action = "baseline"
            registry.promote(version, stats.mae)
        elif _is_significantly_above(
            stats.mae, accepted_mae * (1 + policy.tolerance), stats.noise, policy
        ):
            challenger, test_metrics = _train_and_evaluate_challenger(
                champion, features_df, month, policy
            )
            action = "promoted" if challenger else "rejected"
            if challenger:
                registry.promote(
                    registry.register(challenger, asdict(policy.settings)),
                    test_metrics[-1],
                )
                champion = challenger
                monthly_errors = _compute_monthly_errors(
                    champion, monitored_df.filter(col("pickup_month") > month)
                )
        report_rows.append(
            (
                month,
                version,
                stats.trips,
                stats.mae,
                accepted_mae,
                action,
                *test_metrics,
                registry.in_use(),
            )
        )
    return create_report_df(silver_df.sparkSession, report_rows, _REPORT_SCHEMA)


def _build_point_in_time_features(
    silver_df: DataFrame, year: int, policy: RefreshPolicy
) -> DataFrame:
    """Build the year's feature rows from month-end marts that exclude the held-out test trips."""
    trips_df = silver_df.withColumn(
        "is_test", digest_to_unit_interval(col("row_id")) < policy.test_share
    )
    enricher = Enricher.month_by_month(
        trips_df.filter(~col("is_test")), year, own_month=True
    )
    extra_columns = ["pickup_month", "is_test"]
    return enricher.feature_rows(
        trips_df.filter(picked_up_in(year)), extra_columns
    ).drop("row_id")


def _add_prediction_error(
    model: TipModel, features_df: DataFrame, error_col: str
) -> DataFrame:
    abs_error = F.abs(col(PREDICTION) - col(LABEL))
    return model.predict(features_df).withColumn(error_col, abs_error).drop(PREDICTION)


def _is_significantly_above(
    mean: float, threshold: float, std_error: float | None, policy: RefreshPolicy
) -> bool:
    return (
        std_error is not None and mean - policy.standard_errors * std_error > threshold
    )


def _compute_monthly_errors(model: TipModel, features_df: DataFrame) -> dict[int, Row]:
    error = col("error")
    scored_df = _add_prediction_error(model, features_df, "error")
    monthly_errors_df = scored_df.groupBy("pickup_month").agg(
        count("*").alias("trips"),
        avg(error).alias("mae"),
        standard_error(error).alias("noise"),
    )
    return {row.pickup_month: row for row in monthly_errors_df.collect()}


def _train_and_evaluate_challenger(
    champion: TipModel, features_df: DataFrame, month: int, policy: RefreshPolicy
) -> tuple[FittedModel | None, tuple]:
    """Train a challenger and compare it with the champion on the month's test set.

    Return the challenger (None unless it is significantly better) and a tuple of the test row
    count, champion MAE and challenger MAE.
    """
    first_month = month - policy.training_months + 1
    train_df = features_df.filter(
        col("pickup_month").between(first_month, month) & ~col("is_test")
    )
    train_count = train_df.count()
    if train_count == 0:
        return None, (None, None, None)
    sample_df = random_sample(
        train_df, policy.sample_rows, policy.settings.seed, train_count
    )
    with training_set(sample_df) as stored_sample:
        challenger = fit(stored_sample, policy.settings)

    test_df = features_df.filter((col("pickup_month") == month) & col("is_test"))
    errors_df = _add_prediction_error(
        challenger, _add_prediction_error(champion, test_df, "old"), "new"
    )
    agg_exprs = (
        count("*"),
        avg("old"),
        avg("new"),
        standard_error(col("old") - col("new")),
    )
    test_count, champion_mae, challenger_mae, std_error = errors_df.agg(
        *agg_exprs
    ).first()
    should_promote = _is_significantly_above(
        champion_mae, challenger_mae, std_error, policy
    )
    return challenger if should_promote else None, (
        test_count,
        champion_mae,
        challenger_mae,
    )
