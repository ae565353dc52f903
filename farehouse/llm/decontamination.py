"""Find benchmark passages in a training corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: a segment covers a few megabytes of
whole documents and has one posting list per word. This bounds posting list length even for common
words, and spreads a frequently repeated passage across tasks to avoid skew. Build the index once
and search it for any number of benchmarks.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from farehouse.llm.arrays import lengths_to_offsets, to_list_array
from farehouse.llm.postings import (
    SegmentSearch,
    Windows,
    build_inverted_index,
    merge_overlaps,
)
from farehouse.llm.tasks import (
    Arrays,
    arrow_schema,
    map_blocks,
    to_record_batch,
    ship_package,
    sanitized_text,
)
from farehouse.llm.words import ALPHANUMERIC, Words
from farehouse.operators.frames import union_all
from farehouse.operators.joins import broadcast_if_small, estimate_size_bytes
from farehouse.scratch import new_scratch_folder, stored_copy, temporary_folder

# Bytes of text per segment. Building a segment takes about fifteen times as much memory.
SEGMENT_BYTES = 4 * 2**20

# Benchmark items are broadcast in blocks of about this size; each block scans the index once.
ITEM_BLOCK_BYTES = 4 * 2**20

# Sentinel term for the row that lists a segment's documents. It cannot collide with a real word.
_METADATA_TERM = ""

_INDEX_SCHEMA = (
    "segment long, term string, positions array<int>, "
    "documents array<struct<doc_id: long, n_words: long>>"
)
_MATCH_SCHEMA = "segment long, slot int, doc_id long, item_id string, first_word long, end_word long"
_ROW_KEY = ["segment", "slot"]


@dataclass(frozen=True)
class PositionalIndex:
    """The persisted posting lists of a corpus."""

    lists: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        path: str | None = None,
        *,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all documents without a shuffle, writing to a new `path` or to scratch storage."""
        path = path or new_scratch_folder(docs_df.sparkSession, "index")
        postings_df = map_blocks(
            docs_df, _build_index_segments, _INDEX_SCHEMA, segment_bytes
        )
        # Positions are unique within a segment, so dictionary encoding would only add overhead.
        postings_df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls.open(docs_df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the key (`segment`, `slot`), `doc_id` and `n_words` of each indexed row."""
        docs_df = self.lists.select(
            "segment", posexplode("documents").alias("slot", "document")
        )
        return docs_df.select(*_ROW_KEY, "document.*")

    def matches(
        self,
        items_df: DataFrame,
        *,
        window: int = 10,
        slop: int = 0,
        item_block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find passages containing `window` consecutive words of a benchmark item (item_id, text).

        Shorter items must match in full, and items with no words match nothing. With `slop` 0 this
        is an exact phrase search. Otherwise it is a proximity search: the words must appear in
        order with up to `slop` other words among them. Overlapping matches of an item are merged
        into one span of word positions, from `first_word` (inclusive) to `end_word` (exclusive).
        The result is materialised, so it remains valid after the index is deleted.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and slop cannot be negative."
            )
        texts_df = items_df.select(
            col("item_id").cast("string"), sanitized_text()
        ).distinct()
        size_bytes = texts_df.agg(estimate_size_bytes(texts_df.schema)).first()[0]
        num_blocks = max(1, math.ceil(size_bytes / item_block_bytes))
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return union_all(
            self._search(
                Windows.of(texts_df.filter(block_id == i).toArrow(), window), slop
            )
            for i in range(num_blocks)
        )

    def _search(self, windows: Windows, slop: int) -> DataFrame:
        spark = self.lists.sparkSession
        schema = arrow_schema(_MATCH_SCHEMA)
        ship_package(spark)
        windows_bc = spark.sparkContext.broadcast(windows)

        def search_segment(segment: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    _find_segment_matches(windows_bc.value, segment, slop), schema
                )
            )

        terms = pa.table(
            {"term": pa.concat_arrays([pa.array([_METADATA_TERM]), windows.terms])}
        )
        postings_df = self.lists.join(
            broadcast(spark.createDataFrame(terms)), "term", "left_semi"
        )
        matches_df = stored_copy(
            postings_df.groupBy("segment").applyInArrow(search_segment, _MATCH_SCHEMA)
        )
        windows_bc.destroy()
        return matches_df

    def contamination(self, matches_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` and sorted distinct `item_ids` for each indexed row.

        `n_hit` counts the words covered by any span in `matches_df`. Null or empty text has no
        words. Duplicate rows and rows with a null id are included, and empty input gives an empty
        result. Items with a null id count towards `n_hit` but are omitted from `item_ids`. Other
        input columns are ignored.
        """
        doc_window = Window.partitionBy(*_ROW_KEY).orderBy("first_word", "end_word")
        prev_max_end = F.max("end_word").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_words = greatest(
            col("end_word") - greatest("first_word", prev_max_end), lit(0)
        )
        hits_df = (
            matches_df.withColumn("new_words", new_words)
            .groupBy(*_ROW_KEY)
            .agg(
                F.sum("new_words").alias("n_hit"),
                collect_set("item_id").alias("item_ids"),
            )
        )
        return (
            self.documents()
            .join(hits_df, _ROW_KEY, "left")
            .select(
                "doc_id",
                "n_words",
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the rest unchanged.

    The anti join on `doc_id` is null-safe, so rows sharing an id (even null) are dropped together.
    """
    with temporary_folder(docs_df.sparkSession) as folder:
        matches_df = PositionalIndex.build(docs_df, folder).matches(
            items_df, window=window, slop=slop
        )
    contaminated_df = broadcast_if_small(
        stored_copy(matches_df.select("doc_id").distinct())
    )
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def _build_index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Yield a segment for each batch in a partition: a metadata row, then its posting lists."""
    for segment_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        words = Words.split(batch["text"], ALPHANUMERIC)
        terms, positions, lengths = build_inverted_index(words)
        doc_metadata = pa.table(
            {"doc_id": batch["doc_id"], "n_words": words.counts}
        ).to_pylist()
        yield {
            "segment": [segment_id],
            "term": [_METADATA_TERM],
            "positions": [None],
            "documents": [doc_metadata],
        }
        yield {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "positions": to_list_array(positions, lengths),
            "documents": pa.nulls(len(terms)),
        }


def _find_segment_matches(windows: Windows, segment: pa.Table, slop: int) -> Arrays:
    documents = pc.list_flatten(segment["documents"]).combine_chunks()
    doc_offsets = lengths_to_offsets(np.asarray(documents.field("n_words")))
    search = SegmentSearch(
        windows, segment.filter(pc.not_equal(segment["term"], _METADATA_TERM)), slop
    )
    spans = [np.zeros((3, 0), np.int64)]
    for item_idx, start, end in search.matches():
        within_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        spans.append(
            merge_overlaps(item_idx[within_doc], start[within_doc], end[within_doc])
        )
    item_idx, start, end = merge_overlaps(*np.concatenate(spans, axis=1))
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    return {
        "segment": np.full(len(item_idx), segment["segment"][0].as_py()),
        "slot": doc_idx,
        "doc_id": documents.field("doc_id").take(doc_idx),
        "item_id": windows.item_ids.take(item_idx),
        "first_word": start - doc_offsets[doc_idx],
        "end_word": end - doc_offsets[doc_idx],
    }
