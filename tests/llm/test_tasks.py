"""Tests for batched text processing in tasks and the worker-level cache."""

import pyarrow.compute as pc

from farehouse.llm.statistics import with_statistics
from farehouse.llm.tasks import filter_by_text, with_text_fields
from farehouse.llm.worker import finish_task, get_or_build_cached
from tests.llm.texts import documents


def test_batches_respect_size_limit_without_splitting_texts(spark):
    def get_batch_sizes(texts):
        return {"block": [pc.sum(pc.binary_length(texts)).as_py()] * len(texts)}

    docs_df = documents(spark, ["x" * 300] * 20 + ["y" * 5000]).coalesce(1)
    sizes = [
        row.block
        for row in with_text_fields(
            docs_df, get_batch_sizes, "block long", 1000
        ).collect()
    ]
    assert 300 < max(sizes[:-1]) <= 1000
    assert sizes[-1] == 5000


def test_filter_by_text_evaluates_udf_once_without_shuffle(spark, capsys):
    filter_by_text(documents(spark, ["a"]), pc.is_valid).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert with_statistics(docs_df).select("n_words", "word_chars").first() == (2, 3)


def test_worker_cache_evicts_objects_unused_by_last_task():
    cached = get_or_build_cached(list, "ab")
    finish_task()
    assert get_or_build_cached(list, "ab") is cached
    finish_task()
    finish_task()
    assert get_or_build_cached(list, "ab") is not cached
