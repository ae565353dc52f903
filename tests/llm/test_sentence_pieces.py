"""Tests for encoding (against SentencePiece and brute force), decoding and token counts."""

import itertools
import math
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from farehouse.llm import queries
from farehouse.llm.sentence_pieces import PieceTokenizer
from farehouse.llm.token_counts import LengthHistogram
from farehouse.llm.viterbi import PairViterbi, UnigramViterbi
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.rows import make_dataframe


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_default_tokenizer(spark)


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(model_proto=tokenizer.model)


def random_texts(fragments, count, fragment_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def make_unigram_model(scores):
    """Serialize a SentencePiece model protobuf containing `<unk>` and the given scored pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*pair, 1) for pair in scores.items()
    )


def test_unigram_viterbi_finds_optimal_segmentation():
    rng = random.Random(1)
    scores = {
        piece: -rng.random()
        for piece in ["a", "b", *random_texts("ab", 15, 5)]
        if piece
    }

    def find_best_score(text):
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return max(
            (scores[piece] + find_best_score(text[len(piece) :]) for piece in prefixes),
            default=0,
        )

    for text in random_texts("ab", 60, 14):
        pieces = list(UnigramViterbi(scores).pieces(text))
        assert "".join(pieces) == text
        assert sum(map(scores.get, pieces)) == pytest.approx(find_best_score(text))


@pytest.mark.parametrize("search", [UnigramViterbi, PairViterbi])
def test_viterbi_streams_pieces_from_unbounded_input(search):
    pieces = search({"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2}).pieces(
        itertools.cycle("abc")
    )
    assert list(itertools.islice(pieces, 1000)) == ["ab", "c"] * 500


@pytest.mark.parametrize("across_words", [[], ["a▁b"]])
def test_unigram_model_ids_match_sentencepiece(spark, across_words):
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "▁bab", *across_words]
    model = make_unigram_model(
        {piece: -math.log(2 + i) for i, piece in enumerate(pieces)}
    )
    texts = random_texts("aab  ?", 100, 30)
    processor = SentencePieceProcessor(model_proto=model)
    result = (
        PieceTokenizer(model).encode(documents(spark, texts)).select("doc_id", "ids")
    )
    assert_same_rows(result, enumerate(processor.encode(texts)))


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, tokenizer, library):
    fragments = [
        "the",
        "ing",
        " ",
        "   ",
        "a",
        "\n",
        "é",
        "世界",
        "😀",
        "<s>",
        "=",
        "0",
        "﻿",
    ]
    long_texts = ["ab" * 40_000, " " * 999, "word " * 300_000]
    texts = [*EDGE_CASE_TEXTS, *long_texts, *random_texts(fragments, 300, 40)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded = tokenizer.encode(
        add_conflicting_columns(
            make_dataframe(spark, DOCUMENT_SCHEMA, rows), "ids", "n_tokens"
        )
    )
    result = tokenizer.decode(encoded).select("doc_id", "text", "ids", "round_trip")
    expected = [
        (doc_id, text or "", library.encode(text or ""), True) for doc_id, text in rows
    ]
    assert_same_rows(result, expected)


def test_literal_whitespace_marker_sets_round_trip_to_false(spark, tokenizer):
    assert not tokenizer.encode(documents(spark, ["a▁b"])).first().round_trip
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).isEmpty()


def test_decode_handles_nulls_out_of_range_ids_and_partial_utf8(
    spark, tokenizer, library
):
    unk_text = library.decode([0])
    lead_byte_id = library.piece_to_id("<0xE4>")
    arrays_sql = (
        f"null, array(), array(1, 2), array(-1, null, 99999), array({lead_byte_id})"
    )
    result = tokenizer.decode(
        spark.sql(f"SELECT explode(array({arrays_sql})) AS ids")
    ).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        (unk_text * 3).removeprefix(" "),
        "�",
    ]


def test_queries_match_sentencepiece(spark, data_dir, duck, library):
    rows = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    ids_by_doc = {doc_id: library.encode(text) for doc_id, text in rows}
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(queries.piece_encodings(spark, data_dir), expected)
    lengths = list(map(len, ids_by_doc.values()))
    assert_same_rows(
        queries.token_length_histogram(spark, data_dir), reference_histogram(lengths)
    )


def reference_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [other for other in lengths if other >= length]
        cdf = sum(other <= length for other in lengths) / len(lengths)
        retained_tokens = sum(min(other, length) for other in lengths)
        yield length, lengths.count(length), len(tail_lengths), sum(
            tail_lengths
        ), cdf, retained_tokens


def test_histogram_quantiles_and_truncation_stats_are_exact(spark):
    raw_lengths = [
        None,
        0,
        2**40,
        *[7] * 40,
        *random.Random(0).choices(range(60), k=57),
    ]
    counts_df = add_conflicting_columns(
        make_dataframe(spark, "n_tokens bigint", zip(raw_lengths)), "n_docs", "rank"
    )
    histogram = LengthHistogram.of(counts_df)
    lengths = sorted(length or 0 for length in raw_lengths)
    assert (histogram.n_docs, histogram.n_tokens) == (100, sum(lengths))
    assert_same_rows(histogram.table(), reference_histogram(lengths))
    quantiles = [
        (percent / 100, lengths[max(percent, 1) - 1]) for percent in (0, 7, 50, 99, 100)
    ]
    assert_same_rows(histogram.quantiles([q for q, _ in quantiles]), quantiles)
    limits = [0, 1, 6, 7, 8, 59, 4096, 2**41]
    expected = [
        (n, sum(x > n for x in lengths), sum(min(x, n) for x in lengths))
        for n in limits
    ]
    assert_same_rows(histogram.truncated(limits), expected)


def test_histogram_handles_empty_input(spark, tokenizer):
    histogram = LengthHistogram.of(tokenizer.count(documents(spark, [])))
    assert histogram.table().isEmpty()
    assert_same_rows(histogram.quantiles([0.5]), [(0.5, None)])
    assert_same_rows(histogram.truncated([8]), [(8, 0, 0)])
