"""A salted join that mitigates data skew by spreading the rows of hot keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from farehouse.limits import HOT_KEY_ROWS
from farehouse.operators.joins import broadcast_if_small


def salted_join(
    df: DataFrame, counts_df: DataFrame, join_key: str, *, count: str, spread_by: str
) -> DataFrame:
    """Inner join `df` to a materialised table whose `count` column holds its row count per key.

    Hot keys are salted with the hash of `spread_by`. Only their rows in `counts_df` are replicated.
    """
    n_salts = ceil(col(count) / HOT_KEY_ROWS.of(df.sparkSession))
    hot_keys_df = counts_df.filter(n_salts > 1).select(
        join_key, n_salts.alias("_salts")
    )
    if hot_keys_df.count() == 0:
        return df.join(counts_df, join_key)
    salt = pmod(xxhash64(spread_by), coalesce("_salts", lit(1)))
    salted_df = df.join(broadcast_if_small(hot_keys_df), join_key, "left").withColumn(
        "_salt", salt
    )
    replicated_df = counts_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salts", "_salt")
