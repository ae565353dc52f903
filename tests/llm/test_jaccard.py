"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from farehouse.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from farehouse.llm import duckdb_sql, queries
from farehouse.llm.components import connected_components
from farehouse.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from farehouse.llm.overlaps import (
    JaccardThreshold,
    TilingConfig,
    incidence_product,
    link_similar_rows,
)
from farehouse.scratch import stored_copy
from tests.compare import assert_matches_sql, assert_same_rows, create_duckdb_connection
from tests.event_log import measured_shuffles
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    NON_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.rows import make_dataframe


def reference_clusters(rows, width, percent):
    shingles = {
        doc_id: set(make_ngrams(split_words(text, NON_SPACE), width))
        for doc_id, text in rows
    }

    def is_similar(left, right):
        intersection = shingles[left] & shingles[right]
        union = shingles[left] | shingles[right]
        return (
            left != right
            and intersection
            and 100 * len(intersection) >= percent * len(union)
        )

    neighbors = {
        left: [right for right in shingles if is_similar(left, right)]
        for left in shingles
    }
    roots = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def make_near_duplicate_texts():
    """Build rows with chained edits, templated texts, shared passages and borderline pairs."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " one ", "one two"]
    for seed in range(8):
        words = generate_text(seed, 30 + 15 * seed).split()
        for edit in range(12):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [f"edit{edit}"] * rng.randrange(2)
            texts.append(" ".join(words))
    template = generate_text(20, 44)
    footer = generate_text(21, 40)
    texts += [
        f"{template} {generate_text(seed, 1 + seed % 4 * 4)}"
        for seed in range(100, 124)
    ] + [template]
    texts += [
        f"{generate_text(22, 44)} {generate_text(seed, 8)}" for seed in (130, 130, 131)
    ]
    texts += [f"{generate_text(seed, seed - 199)} {footer}" for seed in range(200, 220)]
    texts += [
        " ".join(generate_text(23, 54).split()[:length]) for length in (54, 44, 43)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_clusters_match_brute_force_with_small_tiles_and_salted_joins(spark, configure):
    configure(BROADCAST_BYTES.setting, 0)
    configure(HOT_KEY_ROWS.setting, 3)
    rows = make_near_duplicate_texts()
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, [*rows, *rows[20:30], (None, "one")]),
        "size",
    )
    result = cluster_by_jaccard(docs, tiling=TilingConfig(rows=3))
    assert_same_rows(result.drop("n_rows"), reference_clusters(rows, 5, 80))


def test_clusters_match_brute_force_with_custom_width_and_threshold(spark):
    rows = [
        (seed, generate_text(seed, 5 + seed % 30, vocabulary=6)) for seed in range(300)
    ]
    result = cluster_by_jaccard(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), width=2, percent=55
    )
    assert_same_rows(result.drop("n_rows"), reference_clusters(rows, 2, 55))


def test_large_groups_with_mixed_similarity_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for original in (
        generate_text(1, 200),
        f"{generate_text(1, 200)} {generate_text(2, 30)}",
        generate_text(3, 120),
    ):
        for _ in range(90):
            words = original.split()
            for pos in rng.sample(
                range(0, len(words), 6), rng.choice([1, 1, 2, 2, 3, 5])
            ):
                words[pos] = "edited"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result = cluster_by_jaccard(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), tiling=TilingConfig(rows=16)
    )
    assert_same_rows(result.drop("n_rows"), reference_clusters(rows, 5, 80))


def test_large_near_duplicate_group_avoids_quadratic_shuffle(spark, tmp_path):
    n_rows = 4000
    common_shingles = list(range(-20, 0))
    rows = [
        (row_id, 22, 1, [row_id, row_id + 1, *common_shingles])
        for row_id in range(n_rows)
    ]
    schema = "row_id bigint, size bigint, weight bigint, shared array<bigint>"
    matrix = stored_copy(spark.createDataFrame(rows, schema))
    with measured_shuffles(spark, tmp_path) as metrics:
        result = link_similar_rows(
            matrix, JaccardThreshold(80), TilingConfig(rows=8), stored_copy
        ).collect()
    assert_same_rows(result, [(row_id, 0, n_rows - 1) for row_id in range(n_rows)])
    # Tiling would replicate each row 500 times.
    assert metrics.records < 50 * n_rows


def test_deduplication_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    long_text = generate_text(1, 150_000)
    suffix = generate_text(2, 50_000)
    retained = [
        (1, long_text),
        (2, f"{long_text} {suffix}"),
        (4, "twice"),
        (5, None),
        (6, ""),
        (None, "twice"),
    ]
    duplicates = [(3, f"{long_text} more"), (4, "twice"), (7, "TWICE")]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, retained + duplicates),
        "is_first",
        "component_id",
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *["theirs"] * 3) for row in retained]
    )


def test_empty_input_yields_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 110)), (7, 7)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 110), 200)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


@pytest.mark.parametrize("columns", [5, 3000])
def test_sparse_product_matches_dense_product(columns):
    probs = np.linspace(0, 1, columns) ** 30
    left, right = (
        np.random.default_rng(n).random((n, columns)) < probs for n in (70, 90)
    )
    indices = (
        pa.chunked_array([list(map(np.flatnonzero, matrix))])
        for matrix in (left, right)
    )
    assert (incidence_product(*indices) == left.astype(int) @ right.T).all()


def test_near_duplicate_query_matches_duckdb(spark, larger_data_dir):
    result = queries.near_duplicate_classes(spark, larger_data_dir)
    assert_matches_sql(
        result, create_duckdb_connection(larger_data_dir), duckdb_sql.JACCARD_CLASSES
    )
