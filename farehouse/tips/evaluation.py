"""Error analysis for saved tip models.

`scored_df` holds rows with the label and a prediction; `features_df` comes from `Enricher`.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR, TARGET_YEAR
from farehouse.functions import metrics
from farehouse.operators.frames import (
    NamedColumns,
    aggregate_grouping_sets,
    aggregate_to_rows,
    alias_columns,
    create_report_df,
    union_with_label,
)
from farehouse.operators.ranking import quantile_position, values_at_positions
from farehouse.scratch import stored_copy
from farehouse.silver.periods import picked_up_between, picked_up_in
from farehouse.tips.features import (
    LABEL,
    PREDICTION,
    Enricher,
    missing_features,
    require_features,
)
from farehouse.tips.models import TipModel, TreeModel, isolate_in_codegen

SEGMENTS = ("pickup_month", "pickup_hour", "payment_type", "pu_location_id")


def _error_metrics() -> NamedColumns:
    actual = col(LABEL)
    predicted = col(PREDICTION)
    return {
        "scored_rows": F.count("*"),
        "rmse": metrics.rmse(actual, predicted),
        "mae": metrics.mae(actual, predicted),
    }


def errors_by_segment(
    scored_df: DataFrame, dimensions: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute error metrics overall and for each value of each dimension, in a single pass."""
    actual = col(LABEL)
    predicted = col(PREDICTION)
    agg_exprs = {
        **_error_metrics(),
        "bias": avg(predicted - actual),
        "r2": metrics.r2(actual, predicted),
    }
    grouping_sets = {"all": (), **{name: (name,) for name in dimensions}}
    segments_df = scored_df.withColumns(
        {name: col(name).cast("int") for name in dimensions}
    )
    return aggregate_grouping_sets(
        segments_df, grouping_sets, *alias_columns(agg_exprs)
    ).select(
        col("grain").alias("dimension"),
        coalesce(*dimensions).alias("segment"),
        *agg_exprs,
    )


def calibration(scored_df: DataFrame, band_width: int = 2) -> DataFrame:
    """Compare actual and predicted tips per prediction band, with the exact p90 absolute error."""
    actual = col(LABEL)
    predicted = col(PREDICTION)
    banded_df = stored_copy(scored_df.select(actual, predicted)).withColumns(
        {
            "band_start": (floor(predicted / band_width) * band_width).cast("int"),
            "abs_error": F.abs(predicted - actual),
        }
    )
    sums = {
        "predicted": F.sum(predicted),
        "tips": F.sum(actual),
        "zeros": count_if(actual == 0),
    }
    # Errors are nearly all distinct, so narrow buckets are needed for low per-bucket cardinality.
    band_stats_df = values_at_positions(
        banded_df,
        ["band_start"],
        "abs_error",
        {"p90": quantile_position(9, 10)},
        sums=sums,
        resolution=2**14,
    )
    row_count = col("group_size")
    return band_stats_df.select(
        "band_start",
        row_count.alias("scored_rows"),
        (col("predicted") / row_count).alias("avg_prediction"),
        (col("tips") / row_count).alias("avg_tip_pct"),
        (col("zeros") / row_count).alias("zero_tip_share"),
        col("p90").alias("p90_abs_error"),
    )


def leakage(
    model: TipModel, silver_df: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Compare monthly RMSE using marts built from all months and from prior months only.

    Both start at `FIRST_PLAUSIBLE_YEAR`, but the all-months ("usual") marts include the tips of the
    trips being scored. Where `has_history` is true, prior months cover the trip's hour and zone,
    and the RMSE gap measures the effect of target leakage. For other trips it mostly reflects
    missing features.
    """
    in_period = picked_up_between(
        date(FIRST_PLAUSIBLE_YEAR, 1, 1), date(year + 1, 1, 1)
    )
    enrichers = {
        "usual": Enricher.from_trips(silver_df.filter(in_period)),
        "prior": Enricher.month_by_month(silver_df, year, own_month=False),
    }
    group_keys = ["pickup_month", "has_history"]
    trips_df = enrichers["prior"].mark_known(
        silver_df.filter(picked_up_in(year)), "has_history"
    )
    feature_dfs = {
        name: enricher.feature_rows(trips_df, group_keys)
        for name, enricher in enrichers.items()
    }

    def build_rmse_column(name: str) -> Column:
        predicted = when(col("marts") == name, col(PREDICTION))
        return metrics.rmse(col(LABEL), predicted).alias(f"rmse_{name}_marts")

    scored_rows = count_if(col("marts") == "usual").alias("scored_rows")
    scored_df = model.predict(union_with_label("marts", feature_dfs))
    return scored_df.groupBy(*group_keys).agg(
        scored_rows, *map(build_rmse_column, enrichers)
    )


def compare_models(models: Mapping[int, TipModel], features_df: DataFrame) -> DataFrame:
    """Evaluate all model versions in one pass, marking those with missing features as refused."""
    scored_df, row_exprs = features_df, []
    for index, (version, model) in enumerate(models.items()):
        missing = missing_features(model.features)
        prediction_col = f"prediction_{index}"
        if missing:
            scored_df = scored_df.withColumn(prediction_col, lit(None).cast("double"))
        else:
            scored_df = model.predict(scored_df).withColumnRenamed(
                PREDICTION, prediction_col
            )
        row_exprs.append(
            {
                "model_version": lit(version),
                "status": lit("refused" if missing else "scored"),
                "missing_features": lit(",".join(missing) if missing else None).cast(
                    "string"
                ),
                "scored_rows": F.count(prediction_col),
                **metrics.error_metrics(col(LABEL), col(prediction_col)),
            }
        )
    return _flag_best_candidate(
        aggregate_to_rows(scored_df, [], row_exprs), ties=desc("model_version")
    )


def errors_by_tree_count(model: TreeModel, features_df: DataFrame) -> DataFrame:
    """Compute error metrics of the first k trees for every k, evaluating each tree once per row."""
    require_features(model.features)
    tree_outputs = {
        f"tree_{i}": isolate_in_codegen(tree.output())
        for i, tree in enumerate(model.trees)
    }
    running_sums = array(*accumulate(map(col, tree_outputs), initial=lit(0.0)))
    errors_df = (
        features_df.select(LABEL, *alias_columns(tree_outputs))
        .select(LABEL, running_sums.alias("sums"))
        .select(LABEL, posexplode_outer("sums").alias("tree_count", PREDICTION))
        .groupBy("tree_count")
        .agg(*alias_columns(_error_metrics()))
    )
    tree_counts = [(count,) for count in range(1, len(model.trees) + 1)]
    curve_df = create_report_df(features_df.sparkSession, tree_counts, "tree_count int")
    curve_df = curve_df.join(errors_df, "tree_count", "left").fillna(0, "scored_rows")
    return _flag_best_candidate(curve_df, ties=asc("tree_count"))


def _flag_best_candidate(candidates_df: DataFrame, ties: Column) -> DataFrame:
    """Flag the lowest RMSE. The unpartitioned window covers only one row per candidate."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("rmse"), ties))
    return candidates_df.withColumn("is_best", isnotnull("rmse") & (rank == 1))


def feature_reliance(model: TreeModel, features_df: DataFrame) -> DataFrame:
    """Compute the model's RMSE with each feature in turn replaced by its mean (mean ablation).

    Each row is scored once unchanged and once per feature used in a split, all in the same task.
    """
    require_features(model.features)
    split_counts = Counter(
        name for tree in model.trees for name in tree.tested_features()
    )
    ablation_ids = {
        name: ablation_id for ablation_id, name in enumerate(split_counts, start=1)
    }
    means = features_df.agg(*(avg(name).alias(name) for name in model.features)).first()
    ablated_columns = {
        name: when(col("blinded") == ablation_id, means[name]).otherwise(col(name))
        for name, ablation_id in ablation_ids.items()
    }
    exploded_df = features_df.withColumn(
        "blinded", explode(lit([0, *ablation_ids.values()]))
    )
    scored_df = model.predict(exploded_df.withColumns(ablated_columns))
    rmse_by_id = dict(
        scored_df.groupBy("blinded").agg(_error_metrics()["rmse"]).collect()
    )
    return create_report_df(
        features_df.sparkSession,
        [
            (
                f,
                split_counts[f],
                rmse_by_id.get(0),
                rmse_by_id.get(ablation_ids.get(f, 0)),
            )
            for f in model.features
        ],
        "feature_name string, split_count bigint, base_rmse double, blinded_rmse double",
    )
