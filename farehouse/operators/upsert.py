"""Upsert operations, implemented as joins on a non-null key.

Updates use a left join and inserts use an anti join because, unlike a full join, these support
broadcasting a small batch. Pass `broadcast` only after checking the source size; it avoids
shuffling the target. For a large batch, `upsert_rows` does both in a single full join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from farehouse.functions.names import column_named
from farehouse.operators.frames import union_all
from farehouse.operators.joins import full_join_salted, left_join_salted


def match_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    *group_cols: str,
    version: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Summarize the target rows whose key appears in the source.

    Each result row has the key, `group_cols`, a row count (`copies`), and an `is_outdated` flag for
    rows that `update_matched` would update. Duplicate keys are aggregated before a shuffle join.
    """
    target_keys = _add_missing_columns(target_df, source_df).select(
        key, *group_cols, *version
    )
    source_keys = source_df.select(key)
    if broadcast:
        key_counts = target_keys.withColumn("copies", lit(1).cast("long"))
    else:
        # Force a sort-merge join; Spark might otherwise broadcast based on the small file size.
        key_counts = (
            target_keys.groupBy(*target_keys.columns)
            .agg(count("*").alias("copies"))
            .hint("merge")
        )
    if not version:
        matched_df = key_counts.join(
            F.broadcast(source_keys) if broadcast else source_keys.distinct(),
            key,
            "left_semi",
        )
        return matched_df.withColumn("is_outdated", lit(True))
    source_versions = source_df.select(key, struct(*version).alias("_offer"))
    is_outdated = _is_newer_version(col("_offer"), version).alias("is_outdated")
    matched_df = key_counts.join(
        F.broadcast(source_versions) if broadcast else source_versions, key
    )
    return matched_df.select(key, *group_cols, "copies", is_outdated)


def find_affected_groups(
    target_df: DataFrame, source_df: DataFrame, key: str, group: Column
) -> DataFrame:
    """Return each target `group` containing a source key; `has_others` flags any unmatched keys.

    The keys on both sides are shuffled once, after map-side deduplication.
    """
    target_by_key = target_df.select(key, group.alias("group")).groupBy(key)
    source_keys = source_df.select(key).distinct().withColumn("_found", lit(True))
    joined_df = target_by_key.agg(collect_set("group").alias("groups")).join(
        source_keys, key, "left"
    )
    groups = joined_df.select(explode("groups").alias("group"), "_found").groupBy(
        "group"
    )
    has_unmatched_keys = bool_or(isnull("_found")).alias("has_others")
    return (
        groups.agg(F.max("_found").alias("_found"), has_unmatched_keys)
        .filter("_found")
        .drop("_found")
    )


def unmatched(
    matched_df: DataFrame, source_df: DataFrame, key: str, *, broadcast: bool = False
) -> DataFrame:
    """Return the source rows whose key is not in `matched_df`, the result of `match_keys`."""
    # The number of distinct matched keys is bounded by the source row count.
    matched_keys = matched_df.select(key).distinct()
    return source_df.join(
        F.broadcast(matched_keys) if broadcast else matched_keys, key, "left_anti"
    )


def update_matched(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    *,
    version: Sequence[str] = (),
    broadcast: bool = False,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Return all target rows, overwriting every value in matched rows with the source values.

    `source_df` must have one row per key; duplicates in the target are preserved. With `version`
    columns, a row is updated only if the source version is higher, with nulls sorting lowest.
    Columns missing from either side are filled with nulls. Pass the result of `match_keys` as
    `copies` to avoid recounting the target keys for a shuffle join.
    """
    target_df, packed_source_df = _add_missing_columns(
        target_df, source_df
    ), _pack_incoming_values(target_df, source_df, key)
    if broadcast:
        joined_df = target_df.join(F.broadcast(packed_source_df), key, "left")
    else:
        joined_df = left_join_salted(target_df, packed_source_df, key, copies)
    return _apply_incoming_values(
        joined_df, _is_newer_version(col("_offer"), version), target_df.columns, key
    )


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    matched_df: DataFrame,
    *,
    version: Sequence[str] = (),
) -> DataFrame:
    """Update matched rows and insert unmatched rows, shuffling the source only once.

    `matched_df` is the result of `match_keys`. `target_df` may omit rows that are up to date.
    """
    target_df, packed_source_df = _add_missing_columns(
        target_df, source_df
    ), _pack_incoming_values(target_df, source_df, key)
    # Add a placeholder for each up-to-date key so that it is not inserted again.
    placeholders_df = matched_df.filter(~col("is_outdated")).select(
        key, lit(True).alias("_stands_in")
    )
    existing_df = union_all(
        [target_df.withColumn("_stands_in", lit(False)), placeholders_df]
    )
    is_placeholder = col("_stands_in")
    joined_df = full_join_salted(existing_df, packed_source_df, key, matched_df).filter(
        ~is_placeholder.eqNullSafe(True)
    )
    use_source = is_placeholder.isNull() | _is_newer_version(col("_offer"), version)
    return _apply_incoming_values(joined_df, use_source, target_df.columns, key)


def _pack_incoming_values(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    source_df = _add_missing_columns(source_df, target_df)
    value_cols = (column_named(name) for name in source_df.columns if name != key)
    return source_df.select(key, struct(*value_cols).alias("_offer"))


def _apply_incoming_values(
    joined_df: DataFrame, use_source: Column, columns: Sequence[str], key: str
) -> DataFrame:
    value_cols = [name for name in columns if name != key]
    source_values = col("_offer")
    is_accepted = col("_accepted")
    return (
        joined_df.withColumn("_accepted", use_source)
        .withColumns(
            {
                n: when(is_accepted, source_values[n]).otherwise(column_named(n))
                for n in value_cols
            }
        )
        .select(*map(column_named, columns))
    )


def _is_newer_version(source_values: Column, version: Sequence[str]) -> Column:
    if not version:
        return source_values.isNotNull()
    source_version = struct(*(source_values[name].alias(name) for name in version))
    return source_values.isNotNull() & (source_version > struct(*version))


def _add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    missing_cols = {
        name: data_type
        for name, data_type in reference_df.dtypes
        if name not in df.columns
    }
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing_cols.items()}
    )
