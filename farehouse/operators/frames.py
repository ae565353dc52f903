"""Helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, when
from pyspark.sql.types import StructType

NamedColumns = Mapping[str, Column]


def alias_columns(columns: NamedColumns) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def to_struct_array(records: Iterable[NamedColumns]) -> Column:
    """Build an array with one struct per record. All records must have the same field names."""
    return array(*(F.struct(*alias_columns(record)) for record in records))


def explode_to_rows(records: Iterable[NamedColumns]) -> Column:
    """Generate one row per record. All records must have the same field names."""
    return inline(to_struct_array(records))


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], records: Iterable[NamedColumns]
) -> DataFrame:
    """Aggregate once and return one row per group for each entry in `records`.

    All records must have the same field names, with aggregates or literals as values. This builds
    a report with a row per column, rule or model in a single scan, without exploding the input.
    """
    return (
        df.groupBy(*keys)
        .agg(to_struct_array(records).alias("lines"))
        .select(*keys, inline("lines"))
    )


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over multiple grouping sets in one scan and one shuffle.

    The `grain` column names each row's grouping set; keys outside that set are null.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    labels = []
    for name, grain in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        labels.append(when(F.grouping_id() == grouping_id, name))
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *keys)
    return grouped.agg(coalesce(*labels).alias("grain"), *aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[int | str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame for a small job report without starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_list = list(rows)
    columns = {
        name: [row[index] for row in row_list]
        for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
