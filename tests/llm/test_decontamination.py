"""Test positional index decontamination against a brute-force search."""

import pytest

from farehouse.llm import duckdb_sql, queries
from farehouse.llm.decontamination import PositionalIndex, drop_contaminated
from tests.compare import assert_matches_sql, assert_same_rows, create_duckdb_connection
from tests.llm.texts import (
    ALPHANUMERIC,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.rows import make_dataframe

BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"


def reference_spans(words, window, slop):
    for start in (i for i, word in enumerate(words) if word == window[0]):
        candidates = iter(enumerate(words[start : start + len(window) + slop], start))
        positions = [
            next((i for i, word in candidates if word == term), None) for term in window
        ]
        if None not in positions:
            yield range(start, positions[-1] + 1)


def reference_contamination(doc_id, text, items, width, slop):
    words = split_words(text, ALPHANUMERIC)
    matched_positions = set()
    matched_items = set()
    for item_id, item_text in items:
        for window in make_ngrams(split_words(item_text, ALPHANUMERIC), width):
            for span in reference_spans(words, window, slop):
                matched_positions.update(span)
                matched_items.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_items - {None})),
    )


@pytest.mark.parametrize(("width", "slop"), [(5, 0), (6, 2)])
def test_contamination_matches_brute_force_across_segments_and_item_blocks(
    spark, width, slop
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 40,
        *(generate_text(seed, seed % 50, vocabulary=4) for seed in range(80)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[40])]
    items = [
        (item_id, generate_text(-item_id, 9, vocabulary=4)) for item_id in (2, 10, 11)
    ]
    items += [
        items[0],
        (2, "ONE!"),
        (None, "日本語 😀"),
        (5, None),
        (6, "?!"),
        (7, "A-a " * 9),
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), "segment", "term", "n_words"
    )
    index = PositionalIndex.build(docs, segment_bytes=300)
    benchmark = make_dataframe(spark, BENCHMARK_ITEM_SCHEMA, items)
    matches = index.matches(benchmark, window=width, slop=slop, item_block_bytes=400)
    expected = [reference_contamination(*row, items, width, slop) for row in rows]
    assert 5 < sum(row[2] > 0 for row in expected) < len(rows) - 20
    assert_same_rows(index.contamination(matches), expected)


def test_persisted_index_finds_span_at_end_of_long_text(spark, tmp_path):
    item = generate_text(1, 14)
    path = str(tmp_path / "index")
    halves = [" ".join(half) for half in (item.split()[:7], item.split()[7:])]
    PositionalIndex.build(documents(spark, [*halves, "word " * 400_000 + item]), path)
    matches = PositionalIndex.open(spark, path).matches(
        make_dataframe(spark, BENCHMARK_ITEM_SCHEMA, [(3, item)])
    )
    assert_same_rows(matches.drop("segment", "slot"), [(2, "3", 400_000, 400_014)])


def test_empty_corpus_or_benchmark_yields_no_matches(spark):
    items = make_dataframe(spark, BENCHMARK_ITEM_SCHEMA, [(1, "one")])
    index = PositionalIndex.build(documents(spark, []))
    assert index.contamination(index.matches(items)).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), items.limit(0)
    ).count() == len(EDGE_CASE_TEXTS)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    rows = [(1, "a leak"), (None, "a leak"), (2, "clean"), (2, "clean"), (3, None)]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), "item_id"
    )
    clean_df = drop_contaminated(
        docs, make_dataframe(spark, BENCHMARK_ITEM_SCHEMA, [(1, "Leak")])
    )
    assert_same_rows(clean_df, docs.filter("doc_id > 1"))


def test_contamination_query_matches_duckdb(spark, larger_data_dir):
    result = queries.benchmark_contamination(spark, larger_data_dir)
    assert_matches_sql(
        result, create_duckdb_connection(larger_data_dir), duckdb_sql.CONTAMINATION
    )
    assert not result.filter("contaminated").isEmpty()
