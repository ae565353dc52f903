"""Hash functions for composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    isnull,
    lit,
    md5,
    substring,
    xxhash64,
)


def row_key(*cols: Column) -> Column:
    """Return the MD5 of the columns joined by '|', treating nulls as empty strings."""
    empty = lit("")
    return md5(concat_ws("|", *(coalesce(col.cast("string"), empty) for col in cols)))


def digest_to_unit_interval(digest: Column) -> Column:
    """Map a hex digest uniformly to [0, 1) using its first eight digits."""
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def fingerprint(*names: str) -> Column:
    """Return a 64-bit hash that, unlike Spark's hashes, distinguishes (null, 7) from (7, null)."""
    return xxhash64(*(expr for name in names for expr in (F.col(name), isnull(name))))
