"""Conform files with schema drift to a single target schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.types import DataType, StructField, StructType

from farehouse.functions.casts import loses_fraction, safe_cast
from farehouse.functions.names import column_named
from farehouse.functions.reuse import reused
from farehouse.operators.frames import NamedColumns, to_struct_array, union_all


@dataclass(frozen=True)
class TargetColumn:
    """An output column. `sources` lists its names in raw files if they differ from `name`."""

    name: str
    data_type: DataType
    sources: tuple[str, ...] = ()

    def find_in(self, schema: StructType) -> StructField | None:
        """Find this column's source field, ignoring case. Raise if the match is ambiguous."""
        source_names = {name.lower() for name in self.sources or (self.name,)}
        matches = [field for field in schema if field.name.lower() in source_names]
        if len(matches) > 1:
            raise ValueError(
                f"Columns {[field.name for field in matches]} all match {self.name}."
            )
        return matches[0] if matches else None

    def read_from(self, schema: StructType) -> Column:
        """Return the source column cast to the target type, or null if `schema` lacks it."""
        source = self.find_in(schema)
        if source is None:
            return lit(None).cast(self.data_type.simpleString())
        return safe_cast(column_named(source.name), source.dataType, self.data_type)


@dataclass(frozen=True)
class TargetSchema:
    """The ordered columns that every file is conformed to."""

    columns: tuple[TargetColumn, ...]

    @classmethod
    def covering(cls, schemas: Iterable[StructType]) -> "TargetSchema":
        """Merge schemas, keeping each column's first-seen casing and widening its type."""
        fields: dict[str, list[StructField]] = {}
        for field in chain(*schemas):
            fields.setdefault(field.name.lower(), []).append(field)
        return cls(
            tuple(
                TargetColumn(group[0].name, _widest_type(group))
                for group in fields.values()
            )
        )

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return [column.name for column in self.columns]

    def __getitem__(self, name: str) -> TargetColumn:
        return self.columns[self.names.index(name)]

    def conform(self, df: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
        """Rename and cast columns, preserving all rows. Extra columns not in `keep` are dropped."""
        return df.select(*_projection(self, df.schema), *keep)

    def unite(self, dfs: Iterable[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
        """Conform each DataFrame separately and union the results."""
        return union_all(self.conform(df, keep) for df in dfs)

    def losses(self, dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
        """Count the values nulled or truncated by conforming, per group and target column."""

        def count_values(df: DataFrame) -> DataFrame:
            counts = to_struct_array(
                _value_counts(column, df.schema) for column in self.columns
            )
            return df.groupBy(*keys).agg(
                count("*").alias("row_count"), counts.alias("lines")
            )

        non_null_count = coalesce("known", lit(0))
        counts_df = union_all(map(count_values, dfs)).select(
            *keys, "row_count", inline("lines")
        )
        return counts_df.select(
            *keys,
            "column_name",
            "row_count",
            isnull("known").alias("is_absent"),
            (col("row_count") - non_null_count).alias("raw_nulls"),
            (non_null_count - col("kept")).alias("lost_values"),
            col("cut").alias("cut_values"),
        )


def _widest_type(fields: Sequence[StructField]) -> DataType:
    dtypes = {field.dataType for field in fields}
    widening_rules = (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
        (TimestampType | TimestampNTZType, TimestampNTZType()),
    )
    compatible = (
        widest
        for base, widest in widening_rules
        if all(isinstance(t, base) for t in dtypes)
    )
    return dtypes.pop() if len(dtypes) == 1 else next(compatible, StringType())


@reused
def _projection(target: TargetSchema, schema: StructType) -> tuple[Column, ...]:
    return tuple(
        column.read_from(schema).alias(column.name) for column in target.columns
    )


def _value_counts(column: TargetColumn, schema: StructType) -> NamedColumns:
    """Build counts of non-null source values (`known`), casts (`kept`) and truncations (`cut`).

    `kept` counts successful casts, including truncated ones. `known` is null if there is no source.
    """
    source = column.find_in(schema)
    non_null_count = expr("bigint(null)")
    cast_count = expr("0L")
    truncated_count = cast_count
    if source is not None:
        source_col = column_named(source.name)
        non_null_count = cast_count = count(source_col)
        if source.dataType != column.data_type:
            cast_count = count(column.read_from(schema))
            truncated_count = count_if(
                loses_fraction(source_col, source.dataType, column.data_type)
            )
    return {
        "column_name": lit(column.name),
        "known": non_null_count,
        "kept": cast_count,
        "cut": truncated_count,
    }
