"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, sf_dir) and processes the output of the previous stage. `sf_dir`
contains the `documents`, `labels` and `benchmark` tables. The quality models are trained on the
labelled documents there, because the input to later stages has few low-quality examples left.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.jaccard import drop_near_duplicates
from farehouse.llm.queries import (
    load_default_tokenizer,
    fitted_quality_classifier,
    fitted_quality_rules,
)
from farehouse.scratch import stored_copy
from farehouse.sources.datasets import read_dataset


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by the monotonic trees."""
    return fitted_quality_rules(spark, sf_dir).filter(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality."""
    return fitted_quality_classifier(spark, sf_dir).filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and flag whether they decode back to the original."""
    return load_default_tokenizer(spark).encode(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir))
    return docs
