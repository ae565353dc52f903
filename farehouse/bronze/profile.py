"""Data profiling for raw monthly files.

`layouts` is a list of DataFrames with a `file_month` column, each containing complete months, such
as `MonthlyFiles.whole_months`. Each profile runs one aggregation per layout regardless of the
number of months, and shuffles only one row per month per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    first,
    inline,
    isnan,
    lit,
    map_zip_with,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from farehouse.bronze.schema import CODE_COLUMNS, KEY_NUMERIC_COLUMNS, WIDE_SCHEMA
from farehouse.functions.casts import safe_cast
from farehouse.functions.names import column_named
from farehouse.functions.reuse import reused
from farehouse.operators.conform import TargetColumn
from farehouse.operators.frames import (
    NamedColumns,
    alias_columns,
    to_struct_array,
    union_all,
)
from farehouse.scratch import checkpoint_df
from farehouse.sources.monthly_folders import FILE_MONTH

# Metric name -> column checked for negative values.
NEGATIVE_COUNTS = {
    "negative_fare_count": "fare_amount",
    "negative_distance_count": "trip_distance",
}

# Metric name -> (aggregate function, timestamp column).
TIME_RANGE = {
    "min_pickup": (F.min, "tpep_pickup_datetime"),
    "max_pickup": (F.max, "tpep_pickup_datetime"),
    "min_dropoff": (F.min, "tpep_dropoff_datetime"),
    "max_dropoff": (F.max, "tpep_dropoff_datetime"),
}


@reused
def column_facts(field: StructField) -> NamedColumns:
    """Build a column's name, type, row count and null count expressions for `aggregate_to_rows`."""
    row_count = count("*")
    return {
        "column_name": lit(field.name),
        "data_type": lit(field.dataType.simpleString()),
        "row_count": row_count,
        "null_count": row_count - count(column_named(field.name)),
    }


def null_profile(layouts: Sequence[DataFrame]) -> DataFrame:
    """Return the data type and null statistics of each column in each month's source file."""
    monthly_df = _aggregate_by_month(
        layouts, lambda rows: {"fields": _null_stats(rows)}
    )
    null_count = col("null_count")
    null_metrics = {
        "null_share": null_count / col("row_count"),
        "has_nulls": null_count > 0,
    }
    return monthly_df.select(FILE_MONTH, inline("fields")).withColumns(null_metrics)


def numeric_profile(
    layouts: Sequence[DataFrame], columns: Sequence[str] = KEY_NUMERIC_COLUMNS
) -> DataFrame:
    """Return summary statistics for the `columns` present each month, counting NaNs separately."""
    monthly_df = _aggregate_by_month(
        layouts, lambda rows: {"numbers": _numeric_stats(rows, columns)}
    )
    return monthly_df.select(FILE_MONTH, inline("numbers"))


def full_profile(layouts: Sequence[DataFrame]) -> DataFrame:
    """Compute monthly row counts, negative value counts, time ranges and column stats in one pass.

    The `fields` and `numbers` arrays hold the `null_profile` and `numeric_profile` statistics.
    """

    def build_aggs(rows: DataFrame) -> NamedColumns:
        def widened_col(name: str) -> Column:
            return WIDE_SCHEMA[name].read_from(rows.schema)

        return {
            "row_count": count("*"),
            **{
                name: count_if(widened_col(column) < 0)
                for name, column in NEGATIVE_COUNTS.items()
            },
            **{
                name: agg_fn(widened_col(column))
                for name, (agg_fn, column) in TIME_RANGE.items()
            },
            "fields": _null_stats(rows),
            "numbers": _numeric_stats(rows, KEY_NUMERIC_COLUMNS),
        }

    return _aggregate_by_month(layouts, build_aggs)


def _aggregate_by_month(
    layouts: Sequence[DataFrame], build_aggs: Callable[[DataFrame], NamedColumns]
) -> DataFrame:
    return union_all(
        df.groupBy(FILE_MONTH).agg(*alias_columns(build_aggs(df))) for df in layouts
    )


def _source_fields(rows: DataFrame) -> list[StructField]:
    return [field for field in rows.schema if field.name != FILE_MONTH]


def _null_stats(rows: DataFrame) -> Column:
    return to_struct_array(map(column_facts, _source_fields(rows)))


def _numeric_stats(rows: DataFrame, columns: Sequence[str]) -> Column:
    fields = {
        name: TargetColumn(name, DoubleType()).find_in(rows.schema) for name in columns
    }
    stats_array = to_struct_array(
        _column_stats(name, field) for name, field in fields.items()
    )
    present_columns = [name for name, field in fields.items() if field]
    return F.filter(
        stats_array, lambda stats: stats["column_name"].isin(present_columns)
    )


@reused
def _column_stats(name: str, field: StructField | None) -> NamedColumns:
    value = lit(None).cast("double")
    if field:
        value = safe_cast(column_named(field.name), field.dataType, DoubleType())
    non_nan_value = when(~isnan(value), value)
    value_count = count(non_nan_value)
    return {
        "column_name": lit(name),
        "value_count": value_count,
        "nan_count": count(value) - value_count,
        "min_value": F.round(F.min(non_nan_value), 4),
        "max_value": F.round(F.max(non_nan_value), 4),
        "mean_value": F.round(try_divide(F.sum(non_nan_value), value_count), 4),
        "stddev_value": F.round(stddev_samp(non_nan_value), 4),
    }


def vendors_by_month(layouts: Sequence[DataFrame]) -> DataFrame:
    """Collect each month's distinct vendor IDs (low cardinality), sorted with null first."""
    distinct_df = (
        WIDE_SCHEMA.unite(layouts, keep=[FILE_MONTH])
        .select(FILE_MONTH, "vendorid")
        .distinct()
    )
    # Wrap the vendor ID in a struct because collect_list drops nulls.
    vendors = sort_array(collect_list(struct("vendorid")))["vendorid"]
    return distinct_df.groupBy(FILE_MONTH).agg(vendors.alias("vendors"))


def drift_from_first_month(layouts: Sequence[DataFrame]) -> DataFrame:
    """Return each month's added, removed or retyped columns relative to the earliest month.

    Column names must match exactly; column order and nullability are ignored.
    """
    return schema_changes(union_all(map(_schema_by_month, layouts)))


def schema_changes(schemas_df: DataFrame) -> DataFrame:
    """Detect schema drift from rows of `file_month` and a `types` map of column name to type."""

    def pair_types(_name: Column, old_type: Column, new_type: Column) -> Column:
        return struct(old_type.alias("baseline_type"), new_type.alias("month_type"))

    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(FILE_MONTH)
    with_baseline_df = schemas_df.withColumns(
        {
            "baseline_month": first(FILE_MONTH).over(month_window),
            "baseline_types": first("types").over(month_window),
        }
    )
    type_pairs = explode(map_zip_with("baseline_types", "types", pair_types))
    old_type = col("change.baseline_type")
    new_type = col("change.month_type")
    kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        with_baseline_df.select(
            FILE_MONTH, "baseline_month", type_pairs.alias("column_name", "change")
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            FILE_MONTH,
            "baseline_month",
            "column_name",
            kind.alias("change_kind"),
            old_type,
            new_type,
        )
    )


def _schema_by_month(rows: DataFrame) -> DataFrame:
    pairs = (
        (field.name, field.dataType.simpleString()) for field in _source_fields(rows)
    )
    type_map = create_map(*(lit(item) for pair in pairs for item in pair))
    return rows.select(FILE_MONTH).distinct().withColumn("types", type_map)


def code_frequencies(
    raw_df: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Compute the monthly frequency of each code and flag codes not seen in an earlier month."""
    counts_df = checkpoint_df(raw_df.groupBy(FILE_MONTH, *columns).count())
    monthly_totals_df = counts_df.groupBy(FILE_MONTH).agg(
        F.sum("count").alias("month_rows")
    )
    first_seen = F.min(FILE_MONTH).over(Window.partitionBy("column_name", "code_value"))
    return (
        counts_df.withColumns({name: col(name).cast("string") for name in columns})
        .unpivot([FILE_MONTH, "count"], list(columns), "column_name", "code_value")
        .groupBy(FILE_MONTH, "column_name", "code_value")
        .agg(F.sum("count").alias("row_count"))
        .join(monthly_totals_df, FILE_MONTH)
        .withColumn("month_share", col("row_count") / col("month_rows"))
        .withColumn("is_new", col(FILE_MONTH) == first_seen)
        .drop("month_rows")
    )
