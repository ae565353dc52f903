"""A Bloom filter built from DataFrame operations, to drop non-matching rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from farehouse.functions.digests import fingerprint
from farehouse.limits import KEY_FILTER_WORDS
from farehouse.scratch import checkpoint_df, stored_copy

# Each key sets four bits in one 64-bit word. Four keys per word gives a 0.5% false positive rate.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over key hashes, capped in size so that it can always be broadcast.

    It has no false negatives. If the key set outgrows the cap, only the false positive rate rises.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, row_count: int | None = None
    ) -> "KeyFilter":
        """Build a filter on a 64-bit hash of a materialised DataFrame. Pass `row_count` if known."""
        row_count = df.count() if row_count is None else row_count
        n_words = max(
            1, min(row_count // _KEYS_PER_WORD, KEY_FILTER_WORDS.of(df.sparkSession))
        )
        hashes_df = df.select(key_hash.alias("_digest"))
        hash_col = col("_digest")
        by_word = hashes_df.groupBy(_word(hash_col, n_words).alias("_word"))
        return cls(
            broadcast(
                checkpoint_df(by_word.agg(bit_or(_bloom_mask(hash_col)).alias("_set")))
            ),
            n_words,
        )

    def candidates(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return rows whose hash may be in the set."""
        return self._joined(df, key_hash, "left_semi")

    def strangers(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return rows whose hash is definitely not in the set."""
        return self._joined(df, key_hash, "left_anti")

    def _joined(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        missing_bits = _bloom_mask(key_hash).bitwiseAND(bitwise_not("_set"))
        word_matches = _word(key_hash, self.size) == col("_word")
        return df.join(self.words, word_matches & (missing_bits == 0), how)


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all duplicates on `columns`, plus a few false positives. Only hashes are shuffled."""
    key_hash = fingerprint(*columns)
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_digest")).count().filter(col("count") > 1)
    )
    return KeyFilter.of(stored_copy(duplicate_hashes_df), col("_digest")).candidates(
        df, key_hash
    )


def _word(key_hash: Column, n_words: int) -> Column:
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words))


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
