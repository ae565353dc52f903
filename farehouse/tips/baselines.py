"""Simple, interpretable baselines for benchmarking the tree-based tip model."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, isnull, lit

from farehouse.defaults import FIRST_HOLDOUT_MONTH, TARGET_YEAR
from farehouse.functions import metrics
from farehouse.functions.numbers import sum_or_zero
from farehouse.gold.marts import HOURLY, LOCATION
from farehouse.operators.frames import (
    aggregate_grouping_sets,
    aggregate_to_rows,
    explode_to_rows,
)
from farehouse.operators.joins import broadcast_if_small
from farehouse.scratch import checkpoint_df
from farehouse.silver.periods import picked_up_in
from farehouse.tips.features import LABEL
from farehouse.tips.training import TimeSplit

EFFECT_FACTORS = ("payment_type", "pu_location_id", "pickup_hour")

# Linear model terms, as SQL expressions over silver columns. Payment type 1 is a card payment.
LINEAR_TERMS = {
    "intercept": "1",
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": "trip_duration_minutes",
    "passengers": "passenger_count",
    "card": "if(payment_type = 1, 1, 0)",
    "airport": "coalesce(is_airport_trip, 0)",
}

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
_COLLINEARITY_TOLERANCE = 1e-12


def mart_baselines(
    silver: DataFrame,
    year: int = TARGET_YEAR,
    first_holdout_month: int = FIRST_HOLDOUT_MONTH,
) -> DataFrame:
    """Evaluate the training months' overall, hourly and zone means on the holdout months.

    Trips with an unseen hour or zone use the overall mean and are counted as fallbacks.
    """
    split = TimeSplit.of_year(silver, year, first_holdout_month)
    grains = {"hourly": HOURLY.keys, "location": LOCATION.keys}
    means = checkpoint_df(
        aggregate_grouping_sets(
            split.train, {"overall": (), **grains}, avg(LABEL).alias("mean")
        )
    )
    overall = means.filter(col("grain") == "overall").first()

    scored = split.test.withColumn(
        "overall", lit(overall and overall.mean).cast("double")
    )
    for grain, keys in grains.items():
        grain_means = means.filter(col("grain") == grain).select(
            *keys, col("mean").alias(grain)
        )
        scored = scored.join(broadcast_if_small(grain_means), list(keys), "left")
    row_exprs = (
        {
            "baseline": lit(name),
            "scored_rows": count("*"),
            "fallback_rows": count_if(isnull(name) & (name in grains)),
            **metrics.error_metrics(col(LABEL), coalesce(name, "overall")),
        }
        for name in ("overall", *grains)
    )
    return aggregate_to_rows(scored, [], row_exprs)


def fit_additive_effects(
    silver: DataFrame,
    year: int = TARGET_YEAR,
    factors: Sequence[str] = EFFECT_FACTORS,
    num_iterations: int = 10,
    shrinkage: float = 20,
) -> DataFrame:
    """Decompose the tip percentage into an overall mean and an additive effect per factor level.

    Backfitting updates one factor at a time from its partial residuals; `shrinkage` is a
    pseudo-count that shrinks the effects of rare levels towards 0. Updates only need sums, so trips
    are pre-aggregated to one cell per combination of levels. The iterations and their window
    functions run on those cells, avoiding skew even if one level has a third of all trips.
    """
    trip_count = col("trips")
    tip_sum = col("tips")
    cells = checkpoint_df(
        silver.filter(picked_up_in(year))
        .groupBy(*factors)
        .agg(count("*").alias("trips"), F.sum(LABEL).alias("tips"))
    )
    overall_mean = lit(cells.agg(F.sum(tip_sum) / F.sum(trip_count)).first()[0]).cast(
        "double"
    )
    effect_cols = {factor: f"{factor}_effect" for factor in factors}

    def build_update_expr(factor: str) -> Column:
        partial_fit = sum(
            (col(effect_cols[other]) for other in factors if other != factor),
            overall_mean,
        )
        window = Window.partitionBy(factor)
        return F.sum(tip_sum - trip_count * partial_fit).over(window) / (
            F.sum(trip_count).over(window) + shrinkage
        )

    update_exprs = {
        effect_col: build_update_expr(factor)
        for factor, effect_col in effect_cols.items()
    }
    cells = cells.withColumns(dict.fromkeys(update_exprs, lit(0.0)))
    for _ in range(num_iterations):
        for effect_col, update_expr in update_exprs.items():
            cells = cells.withColumn(effect_col, update_expr)
        cells = checkpoint_df(cells)

    level_effects = explode_to_rows(
        {"factor": lit(factor), "factor_level": col(factor), "effect": col(effect_col)}
        for factor, effect_col in effect_cols.items()
    )
    return (
        cells.select(trip_count, level_effects)
        .groupBy("factor", "factor_level")
        .agg(F.sum(trip_count).alias("trip_count"), F.max("effect").alias("effect"))
        .withColumn("overall_mean", overall_mean)
    )


def linear_baseline(
    silver: DataFrame,
    year: int = TARGET_YEAR,
    first_holdout_month: int = FIRST_HOLDOUT_MONTH,
) -> DataFrame:
    """Fit OLS on the training months and return one row per term, with the holdout RMSE."""
    split = TimeSplit.of_year(silver, year, first_holdout_month)
    terms = [
        expr(term).cast("double").alias(name) for name, term in LINEAR_TERMS.items()
    ]
    train_rows, coefficients = _fit_least_squares(split.train.select(*terms, LABEL))
    prediction = sum(col(name) * weight for name, weight in coefficients.items())
    model_metrics = {
        "train_rows": lit(train_rows).cast("bigint"),
        "test_rows": count("*"),
        "test_rmse": metrics.rmse(col(LABEL), prediction),
    }
    row_exprs = (
        {"term": lit(name), "coefficient": lit(weight), **model_metrics}
        for name, weight in coefficients.items()
    )
    return aggregate_to_rows(split.test.select(*terms, LABEL), [], row_exprs)


def _fit_least_squares(df: DataFrame) -> tuple[int, dict[str, float]]:
    """Regress the last column on the others; return the row count and the coefficients.

    Spark sums the pairwise column products in one pass, so the driver only solves the normal
    equations, one per term. They are scaled first so that feature units do not affect accuracy.
    """
    columns = df.columns
    pairs = combinations_with_replacement(map(col, columns), 2)
    row_count, *sums = df.agg(
        count("*"), *(sum_or_zero(a * b) for a, b in pairs)
    ).first()
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = sums
    moments = upper + np.triu(upper, 1).T
    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    scaled_coefs = np.linalg.lstsq(
        gram / np.outer(scale, scale), rhs / scale, _COLLINEARITY_TOLERANCE
    )[0]
    return row_count, dict(
        zip(columns[:-1], (scaled_coefs / scale).tolist(), strict=True)
    )
