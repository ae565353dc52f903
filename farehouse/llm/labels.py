"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from farehouse.llm.tasks import sanitized_text

_HASH_BUCKETS = 2**40


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `n_folds` is `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents as (doc_id, label, text), independent of partitioning.

    Ids are sampled deterministically by hash from those whose `label_col` in `labels` is 0 or 1.
    Duplicate ids count once, and ids with conflicting labels are excluded.
    """
    label = col(label_col).try_cast("int")
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
    )
    bucket = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS))
    # Downsample first so the sort sees only a small multiple of `max_rows`, whatever the input size.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sample = (
        valid_labels.filter(bucket < fraction * _HASH_BUCKETS)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max(sanitized_text()).alias("text"))
