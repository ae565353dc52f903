"""Encode text to SentencePiece token IDs and decode it back, without a shuffle.

The SentencePiece library is only used to load the model and normalise text. Segmentation uses the
streaming search in `viterbi`, which runs in linear time even on text without spaces. Unigram and
BPE models produce the same IDs as the library; user-defined symbols are treated as normal pieces.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from farehouse.llm.arrays import lengths_to_offsets, from_list_array, to_list_array
from farehouse.llm.tasks import Arrays, with_block_fields, with_text_fields
from farehouse.llm.viterbi import PairViterbi, UnigramViterbi
from farehouse.llm.worker import get_or_build_cached, release_memory
from farehouse.sources.storage import Storage

# SentencePiece's whitespace marker.
_SPACE = "▁"

_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Maximum total size of the words cached per Python worker: about 500,000 words.
_CACHED_BYTES = 6 * 2**20


@dataclass(frozen=True)
class PieceTokenizer:
    """A tokenizer backed by a serialised SentencePiece model, shipped in the task closure.

    All methods preserve rows, including duplicates, and return an empty result for empty input.
    Output columns overwrite existing columns of the same name.
    """

    model: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceTokenizer":
        """Load a model from any file system accessible to Spark."""
        folder, _, filename = path.rpartition("/")
        return cls(Storage(spark, folder or ".").read_bytes(filename))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each full text, adding `ids`, `n_tokens` and `round_trip`. Null counts as empty.

        `round_trip` is true if decoding the IDs reproduces the input. It is false if normalisation
        changes the text, the model cannot represent a character, or the text contains the
        whitespace marker U+2581.
        """

        def encode_block(texts: pa.Array) -> Arrays:
            codec = self._codec()
            ids, counts = codec.encode(texts)
            round_trip = pc.equal(
                pa.array(codec.decode(ids, counts), texts.type), texts
            )
            return {
                "ids": to_list_array(ids, counts),
                "n_tokens": counts,
                "round_trip": round_trip,
            }

        schema = "ids array<int>, n_tokens long, round_trip boolean"
        return with_text_fields(docs, encode_block, schema)

    def count(self, docs: DataFrame) -> DataFrame:
        """Add only `n_tokens`, to avoid transferring token IDs out of the task."""

        def count_block(texts: pa.Array) -> Arrays:
            return {"n_tokens": self._codec().encode(texts)[1]}

        return with_text_fields(docs, count_block, "n_tokens long")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a `text` column. A null or empty array decodes to an empty string.

        Control tokens are skipped, null or out-of-range IDs decode as the unknown token, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def decode_block(id_lists: pa.Array) -> Arrays:
            return {"text": self._codec().decode(*from_list_array(id_lists))}

        ids = col("ids").cast("array<long>")
        return with_block_fields(encoded_df, ids, decode_block, "text string")

    def _codec(self) -> "_Codec":
        return get_or_build_cached(_Codec, self.model)


class _WordCache:
    """An LRU cache from words to token IDs, stored in Arrow arrays to reduce memory use."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode
        self._known = self._encoded(pa.array([], pa.string()))

    def ids_of(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the token IDs for each word, encoding cache misses. Words must be distinct."""
        is_hit = pc.is_in(self._known["word"], words)
        hits = self._known.filter(is_hit)
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        requested = pa.concat_tables([hits, self._encoded(misses)])
        entries = pa.concat_tables([requested, self._known.filter(pc.invert(is_hit))])
        n_retained = np.cumsum(pc.binary_length(entries["word"])).searchsorted(
            _CACHED_BYTES
        )
        self._known = entries[:n_retained].combine_chunks()
        return requested["ids"].take(pc.index_in(words, requested["word"]))

    def _encoded(self, words: pa.Array) -> pa.Table:
        ids = pa.array(map(self._encode, words.to_pylist()), pa.list_(pa.int32()))
        return pa.table({"word": words, "ids": ids})


class _Codec:
    """A per-worker encoder and decoder with a cache of recently encoded words."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._normalize = processor.normalize
        self._unknown = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                if not processor.is_unused(token_id):
                    self._ids[piece] = token_id
        self._surfaces = pa.array(surfaces, pa.binary())
        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._search = (UnigramViterbi if _is_unigram(processor) else PairViterbi)(
            scores
        )
        self._always_cut = _build_boundary_table(scores)
        self._recent = _WordCache(self._word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the token count per text."""
        release_memory()
        words, word_offsets = self._split(
            [self._normalize(x).encode() for x in texts.to_pylist()]
        )
        dict_array = words.dictionary_encode()
        ids, lengths = from_list_array(
            self._recent.ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return self._single_unknowns(ids, lengths_to_offsets(lengths)[word_offsets])

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split into words at boundaries no piece can span, which all segmentations must share."""
        content = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(content) + 1, bool)
        data = np.frombuffer(content, np.uint8).astype(np.uint16)
        is_boundary[1:-1] = self._always_cut[256 * data[:-1] + data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(content)
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), boundaries.searchsorted(text_offsets)

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self._search.pieces(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown)
        return ids

    def _single_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Collapse consecutive unknown tokens within each text; return the new IDs and counts."""
        unk_indices = np.flatnonzero(ids == self._unknown)
        repeats = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return np.delete(ids, repeats), np.diff(offsets - repeats.searchsorted(offsets))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode flattened token IDs into texts, given the token count per text."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        )
        surfaces = to_list_array(
            self._surfaces.take(valid_ids.astype(np.int32)), counts
        )
        dummy_prefix = b" " if self._adds_space else b""
        joined = pc.binary_join(surfaces, b"").to_pylist()
        return [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a mask of the byte pairs that force a token boundary, indexed by 256 * first + second."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, _CONTINUATION_BYTES] = False
    for byte_pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[byte_pair] = False
    return is_boundary.ravel()


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
