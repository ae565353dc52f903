"""Test the license scanner against brute-force sliding-window template matching."""

import random

import pytest

from farehouse.llm import queries
from farehouse.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from farehouse.llm.licenses import LicenseScanner
from farehouse.llm.minhash import ROWS_PER_BAND
from tests.compare import assert_same_rows, create_duckdb_connection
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


def reference_license_matches(text, templates):
    doc_shingles = make_ngrams(split_words(text, ALPHANUMERIC), 3)
    for name, template_text in templates:
        shingles = make_ngrams(split_words(template_text, ALPHANUMERIC), 3)
        max_overlap = max(
            len(set(shingles) & set(doc_shingles[i : i + 2 * len(shingles)]))
            for i in range(len(doc_shingles))
        )
        if max_overlap >= 0.8 * len(set(shingles)):
            yield name


def test_lsh_banding_has_no_false_negatives_on_corrupted_templates(spark):
    templates = [
        LicenseTemplate(f"made-up-{n:03}", generate_text(n, n))
        for n in (3, 4, 7, 12, 20, 45, 120)
    ]
    rng, texts = random.Random(0), []
    for seed in range(1000, 1200):
        # Build deliberately corrupted copies of the synthetic templates.
        words = rng.choice(templates).text.split()
        corrupted = [word if rng.random() > 0.06 else "changed" for word in words]
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 40),
                    *corrupted,
                    generate_text(-seed, seed % 7),
                ]
            )
        )
    expected = [
        (n, list(reference_license_matches(text, templates)))
        for n, text in enumerate(texts)
    ]
    assert 40 < sum(bool(names) for _, names in expected) < 170
    result = LicenseScanner(templates).scan(documents(spark, texts))
    assert_same_rows(result.select("doc_id", "licenses"), expected)


def test_band_count_meets_false_negative_bound():
    for index in LicenseScanner(miss_chance=1e-6).indexes:
        assert (1 - index.least_similarity**ROWS_PER_BAND) ** index.bands <= 1e-6


def test_each_common_template_matches_only_its_own_license(spark):
    result = LicenseScanner().scan(
        documents(spark, [text for _, text in COMMON_TEMPLATES])
    )
    assert [row.licenses for row in result.collect()] == [
        [name] for name, _ in COMMON_TEMPLATES
    ]


def test_scan_handles_edge_cases_and_notices_at_end_of_long_text(spark):
    notice = "# ALL RIGHTS\n# reserved; under the MIT license"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "word " * 400_000 + notice),
        (None, notice),
        (None, notice),
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), "licenses"
    )
    result = LicenseScanner().scan(docs).drop("text").collect()
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [row.licenses for row in result] == [[]] * len(EDGE_CASE_TEXTS) + [
        expected_licenses
    ] * 3
    assert result[-3].license_matches[1] == ("MIT", 1.0, 2, 400_003, 400_007)
    assert LicenseScanner().scan(documents(spark, [])).isEmpty()
    assert LicenseScanner([]).scan(docs).filter("size(licenses) > 0").isEmpty()


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="3 words"):
        LicenseScanner([LicenseTemplate("short", "MIT License")])


def test_license_query_finds_expected_notices_in_source_documents(
    spark, larger_data_dir
):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    rows = (
        create_duckdb_connection(larger_data_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (n, [name for name, phrase in phrases.items() if phrase in text])
        for n, text in rows
    ]
    result = queries.license_notices(spark, larger_data_dir)
    assert_same_rows(result.select("doc_id", "licenses"), expected)
