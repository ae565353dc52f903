"""Run each operator with default settings on the `documents`, `labels` and `benchmark` datasets."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from farehouse.errors import JobError
from farehouse.llm.decontamination import PositionalIndex
from farehouse.llm.jaccard import cluster_by_jaccard
from farehouse.llm.labels import in_fold
from farehouse.llm.language_model import LanguageModel
from farehouse.llm.licenses import LicenseScanner
from farehouse.llm.quality_classifier import QualityClassifier
from farehouse.llm.quality_rules import QualityRules
from farehouse.llm.sentence_pieces import PieceTokenizer
from farehouse.llm.sharding import assign_shards
from farehouse.llm.token_counts import LengthHistogram
from farehouse.llm.toxicity import ToxicityModel
from farehouse.sources.datasets import read_dataset

TOKENIZER_FILE = "piece_bpe_32k.model"

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")

# Size of the document ID, added to the text size to get the stored size.
_ID_BYTES = 8


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")


def load_default_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> PieceTokenizer:
    """Load the default tokenizer from a local folder, falling back to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise JobError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return PieceTokenizer.load(
        spark, f"file://{Path(folder).resolve()}/{TOKENIZER_FILE}"
    )


def fitted_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Fit the quality rules on the labelled documents in `data_dir`."""
    return QualityRules.fit(
        _read_texts(spark, data_dir), read_dataset(spark, data_dir, "labels")
    )


def fitted_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labels in `data_dir`, with a 20% holdout."""
    labels = read_dataset(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return QualityClassifier.fit(_read_texts(spark, data_dir), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = PositionalIndex.build(_read_texts(spark, data_dir))
    matches = index.matches(read_dataset(spark, data_dir, "benchmark"))
    return index.contamination(matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check whether it round-trips."""
    return (
        load_default_tokenizer(spark).encode(_read_texts(spark, data_dir)).drop("text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules."""
    return (
        fitted_quality_rules(spark, data_dir)
        .judge(_read_texts(spark, data_dir))
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding 25% of the labels out of training."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        docs, read_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with a 20% holdout."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(1, 5)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size.

    Identical texts sort together within a Hilbert cell. The full text goes through the shuffle,
    and `size` and `text_crc32` are recomputed from it afterwards.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (octet_length(text_bytes).cast("long") + _ID_BYTES).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    docs = read_dataset(spark, data_dir, "documents")
    docs_with_metadata = docs.select("doc_id", "text", "lang", "source", size, checksum)
    tie_breakers = "text_crc32", "doc_id"
    sharded_df = assign_shards(
        docs_with_metadata, SHARD_DIMENSIONS, SHARDS, tie_breakers=tie_breakers
    )
    return sharded_df.select(
        "doc_id",
        size,
        checksum,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licence notices in each document and return their positions."""
    return LicenseScanner().scan(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, and its holdout flag."""
    scored_df = fitted_quality_classifier(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity of word 5-grams."""
    return cluster_by_jaccard(_read_texts(spark, data_dir)).drop("n_rows")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated token total for each sequence length."""
    return LengthHistogram.of(
        load_default_tokenizer(spark).count(_read_texts(spark, data_dir))
    ).table()
