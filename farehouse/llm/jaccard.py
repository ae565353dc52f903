"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Intersection sizes come from a blocked product of the document-by-shingle matrix with its transpose
(see `overlaps`). The matrix is first reduced in three steps, none of which can lose a match:

1. Deduplicate documents with identical shingle sets into one weighted row.
2. Prune sets that have too many singleton shingles (found in no other set) to reach the threshold.
   One band of columns is enough to prune most texts, so only the rest are shuffled in full.
3. Drop singleton columns and deduplicate the resulting rows. Pages that differ only in a date or
   serial number therefore cost no more than exact duplicates, however many there are.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
)

from farehouse.llm.arrays import to_list_array
from farehouse.llm.components import connected_components
from farehouse.llm.overlaps import JaccardThreshold, TilingConfig, link_similar_rows
from farehouse.llm.skew import salted_join
from farehouse.llm.tasks import Arrays, map_blocks
from farehouse.llm.words import NON_SPACE, Words
from farehouse.operators.joins import broadcast_if_small
from farehouse.scratch import Store, stored_copy, temporary_copies
from farehouse.session import changed_setting

# Width of the prefilter's column band, as a multiple of the allowed fraction of unshared shingles.
_BAND_MARGIN = 1.5

# Every step materializes its result, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    tiling: TilingConfig | None = None
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id`, `n_links` and `n_rows`.

    Each document is represented by its set of `width`-word shingles, split on whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their similarity is
    at least `percent` percent. `n_links` counts a document's direct matches, and `component_id` is
    the smallest id in its connected component.

    A null or blank text has an empty set and no links. Rows with a null id are dropped. The `n_rows`
    rows that share an id count as one document; if their texts differ, the set with the smallest
    digest is used. Empty input gives empty output, and other columns are ignored.
    """
    threshold = JaccardThreshold(percent)
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with changed_setting(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ), temporary_copies() as store:
        doc_sets = stored_copy(_map_docs_to_sets(texts, width))
        sets = store(_deduplicate_sets(doc_sets))
        candidates = store(_find_candidate_sets(texts, sets, width, threshold))
        full_sets = store(_build_full_sets(texts, candidates, width))
        pruned_sets = store(_drop_singleton_shingles(full_sets, threshold, store))
        rows = store(_deduplicate_matrix_rows(pruned_sets))
        shared_shingles = pruned_sets.select(
            col("set_id").alias("row_id"), "size", "shared"
        )
        matrix = store(shared_shingles.join(rows.select("row_id", "weight"), "row_id"))
        links = store(
            link_similar_rows(matrix, threshold, tiling or TilingConfig(), store)
        )
        components = _assign_components(
            pruned_sets, store(_with_links(rows, links, store)), threshold
        )
        set_results = stored_copy(sets.drop("size").join(components, "set_id", "left"))

    doc_results = salted_join(
        doc_sets, set_results, "set_key", count="copies", spread_by="doc_id"
    )
    has_words = col("size") > 0
    component_id = when(has_words, coalesce("component_id", "set_id")).otherwise(
        col("doc_id")
    )
    n_links = when(has_words, coalesce("n_links", col("copies") - 1)).otherwise(0)
    return doc_results.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        n_links.alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each `cluster_by_jaccard` cluster.

    Rows with a null id belong to no cluster and are kept. All columns pass through unchanged.
    """
    clusters = cluster_by_jaccard(docs, width=width, percent=percent)
    is_canonical = col("doc_id") == col("component_id")
    duplicates = clusters.filter(~is_canonical | (col("n_rows") > 1))
    duplicate_ids = stored_copy(
        duplicates.select("doc_id", is_canonical.alias("is_first"))
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("is_first")
    if repeated_ids.count() == 0:
        return unique_docs
    return unique_docs.union(
        filter_docs(repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _build_shingle_sets(texts: DataFrame, width: int, fraction: float) -> DataFrame:
    """Return each text's set digest, set size and shingles in the first `fraction` of the hash range."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            words = Words.split(batch["text"], NON_SPACE)
            shingle_starts, hashes = words.shingles(width, or_whole=True)
            doc_hashes = np.split(
                hashes, np.searchsorted(shingle_starts, words.bounds[1:-1])
            )
            sets = list(map(_sorted_distinct, doc_hashes))
            bands = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in sets
            ]
            yield {
                "doc_id": batch["doc_id"],
                "set_key": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "size": list(map(len, sets)),
                "shingles": to_list_array(
                    np.concatenate(bands).view(np.int64), list(map(len, bands))
                ),
            }

    schema = "doc_id long, set_key binary, size long, shingles array<long>"
    return map_blocks(texts, shingle_batches, schema)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _map_docs_to_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the set digest, set size and row count for each `doc_id`."""
    min_set = F.min(struct("set_key", "size")).alias("set")
    ids = (
        _build_shingle_sets(texts, width, 0)
        .groupBy("doc_id")
        .agg(min_set, count("*").alias("n_rows"))
    )
    return ids.select("doc_id", "set.*", "n_rows")


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    return doc_sets.groupBy("set_key", "size").agg(
        F.min("doc_id").alias("set_id"),
        count("*").alias("copies"),
        (F.max("n_rows") > 1).alias("has_repeated_id"),
    )


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Prefilter sets on one band of columns, keeping those that may still match another set.

    A shingle is a singleton if it appears in no more rows than its set has copies. A repeated id
    may map to several different sets, so it is never pruned here.
    """
    band = _build_shingle_sets(
        texts, width, _BAND_MARGIN * (100 - threshold.percent) / 100
    )
    entries = band.select("doc_id", explode("shingles").alias("shingle"))
    shingle_counts = entries.groupBy("shingle").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    singleton_counts = shingle_counts.groupBy("set_id", "copies").agg(
        count("*").alias("n_own")
    )
    set_stats = sets.filter(col("size") > 0).join(
        singleton_counts, ["set_id", "copies"], "left"
    )
    may_link = coalesce("n_own", lit(0)) <= threshold.slack(col("size"))
    return set_stats.filter(may_link | col("has_repeated_id")).select(
        "set_key", "set_id", "copies"
    )


def _build_full_sets(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return the candidate sets with all of their shingles."""
    ids = broadcast_if_small(candidates.select(col("set_id").alias("doc_id")))
    full_sets = _build_shingle_sets(
        texts.join(ids, "doc_id", "left_semi"), width, 1
    ).drop("doc_id")
    return full_sets.dropDuplicates(["set_key"]).join(candidates, "set_key")


def _drop_singleton_shingles(
    sets: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    """Return the sets that can still match, each with its `shared` shingles sorted rarest first."""
    entries = sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_counts = entries.groupBy("shingle").agg(count("*").alias("n_sets"))
    shared_counts = store(shingle_counts.filter(col("n_sets") > 1))
    shared_entries = salted_join(
        entries, shared_counts, "shingle", count="n_sets", spread_by="set_id"
    )
    rarest_first = sort_array(collect_list(struct("n_sets", "shingle")))["shingle"]
    # A set's entries span all partitions, so map-side aggregation would not reduce the shuffle.
    shared = (
        shared_entries.repartition("set_id")
        .groupBy("set_id")
        .agg(rarest_first.alias("shared"))
    )

    size = col("size")
    n_shared = F.size("shared").cast("long")
    row_key = unhex(md5(concat(size.cast("string"), col("shared").cast("string"))))
    return (
        shared.join(sets.select("set_id", "size", "copies"), "set_id")
        .filter(size - n_shared <= threshold.slack(size))
        .withColumns({"n_shared": n_shared, "row_key": row_key})
    )


def _deduplicate_matrix_rows(pruned_sets: DataFrame) -> DataFrame:
    return pruned_sets.groupBy("row_key").agg(
        F.min("set_id").alias("row_id"),
        F.sum("copies").alias("weight"),
        count("*").alias("n_sets"),
    )


def _with_links(rows: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add each linked row's component `root` and its count of matches in other rows (`outside`)."""
    roots = connected_components(links.select("row_id", "root"), store).toDF(
        "row_id", "root"
    )
    link_counts = links.groupBy("row_id").agg(F.sum("linked_weight").alias("outside"))
    return rows.join(link_counts, "row_id", "left").join(roots, "row_id", "left")


def _assign_components(
    pruned_sets: DataFrame, rows: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return `component_id` and `n_links` for each set that may match more than its exact duplicates.

    Sets merged into one matrix row intersect in exactly their shared shingles. Even if that is
    below the threshold, they are connected transitively through any other row linked to theirs.
    """
    sets = salted_join(pruned_sets, rows, "row_key", count="n_sets", spread_by="set_id")
    meets_threshold = threshold.reached(col("n_shared"), col("size"), col("size"))
    n_internal_links = when(meets_threshold, col("weight")).otherwise(col("copies")) - 1
    return sets.filter(meets_threshold | col("outside").isNotNull()).select(
        "set_id",
        coalesce("root", "row_id").alias("component_id"),
        (n_internal_links + coalesce("outside", lit(0))).alias("n_links"),
    )
