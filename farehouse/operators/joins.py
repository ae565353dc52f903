"""Size-aware joins that broadcast a side only if it is small enough, and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from farehouse.functions.digests import fingerprint
from farehouse.functions.names import column_named
from farehouse.functions.numbers import sum_or_zero
from farehouse.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from farehouse.operators.key_filter import KeyFilter
from farehouse.scratch import checkpoint_df

# Size of a row in a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW = 40
_BYTES_PER_FIELD = 8

# Maximum salts per hot key. The cap exists only to limit replication of the other side.
_MAX_SALTS = 100_000


def estimate_size_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size of rows with this schema."""
    lengths = (
        sum_or_zero(octet_length(_as_bytes(field.name, field.dataType)))
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
        or not isinstance(field.dataType, AtomicType)
    )
    return sum(lengths, count("*") * (_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)))


def _as_bytes(name: str, data_type: DataType) -> Column:
    value = column_named(name)
    return value if isinstance(data_type, AtomicType) else value.cast("string")


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return df.agg(estimate_size_bytes(df.schema)).first()[0] <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and add a broadcast hint if it is within the size limit.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _fits_broadcast_limit(df) else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for joining back to a large table, and broadcast it if small."""
    return broadcast_if_small(checkpoint_df(df))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_size_aware(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join to a materialised `right`, broadcasting it if small and salting otherwise."""
    if _fits_broadcast_limit(right):
        return left.join(broadcast(right), key, "left")
    return left_join_salted(left, right, key)


def inner_join_size_aware(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Like `left_join_size_aware`, but drop unmatched `left` rows, mostly before any shuffle."""
    if _fits_broadcast_limit(right):
        return left.join(broadcast(right), key)
    candidates_df = KeyFilter.of(right, xxhash64(key)).candidates(left, xxhash64(key))
    joined_df = left_join_salted(
        candidates_df, right.withColumn("_found", lit(True)), key
    )
    return joined_df.filter("_found").drop("_found")


def left_join_salted(
    left: DataFrame, right: DataFrame, key: str, key_counts_df: DataFrame | None = None
) -> DataFrame:
    """Left join with salting, so that no single task receives all `left` rows of a hot key.

    Keys are counted first unless `key_counts_df` (the join key and a `copies` column) is given.
    Rows of a hot key are salted round-robin, and only that key's `right` rows are replicated.
    `left` must be read directly from files, so that a retried task sees its rows in the same
    order and assigns the same salts.
    """
    salted_left, salted_right = _salt_join_sides(left, right, key, key_counts_df)
    return salted_left.join(salted_right, [key, "_salt"], "left").drop(
        "_salt", "_is_hot"
    )


def full_join_salted(
    left: DataFrame, right: DataFrame, key: str, key_counts_df: DataFrame | None = None
) -> DataFrame:
    """Like `left_join_salted`, but also keep unmatched `right` rows."""
    salted_left, salted_right = _salt_join_sides(
        left.withColumn("_is_left", lit(True)), right, key, key_counts_df
    )
    # A hot key always has a match, so drop `right` replicas whose salt received no `left` rows.
    joined_df = salted_left.join(salted_right, [key, "_salt"], "full").filter(
        col("_is_left") | ~col("_is_hot")
    )
    return joined_df.drop("_salt", "_is_left", "_is_hot")


def _salt_join_sides(
    left: DataFrame, right: DataFrame, key: str, key_counts_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    hot_key_threshold = HOT_KEY_ROWS.of(left.sparkSession)
    counts_df = (
        left.withColumn("copies", lit(1)) if key_counts_df is None else key_counts_df
    )
    totals_df = counts_df.groupBy(fingerprint(key).alias("_hash")).agg(
        F.sum("copies").alias("count")
    )
    hot_counts_df = totals_df.filter(col("count") > hot_key_threshold)
    required_salts = least(
        ceil(col("count") / hot_key_threshold), lit(_MAX_SALTS)
    ).cast("int")
    hot_keys_df = materialize_lookup_table(
        hot_counts_df.select("_hash", required_salts.alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column, *extra_cols: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, fingerprint(key) == col("_hash"), "left")
        return joined_df.select(
            *map(column_named, df.columns), salt.alias("_salt"), *extra_cols
        )

    salted_left = add_salt(left, monotonically_increasing_id() % n_salts)
    is_hot = isnotnull("_salts").alias("_is_hot")
    return salted_left, add_salt(right, explode(sequence(lit(0), n_salts - 1)), is_hot)
