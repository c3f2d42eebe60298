"""Bloom filter for pruning rows that can't match a set of keys before a shuffle.

The filter is stored as a table of 64-bit words. It has no false negatives but allows false positives, so an exact
match must follow. The table is broadcast and capped at ``WORDS`` rows: beyond roughly ten million keys, only the
false positive rate grows. Rows with equal keys always get the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldtrail.storage.scratch import materialize

WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with its bitset in ``words`` and the schema of its key columns in ``key``."""

    words: DataFrame
    key: StructType

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the keys in ``rows``."""
        return cls(
            _build_bitset_words(rows, F.xxhash64(*keys)), rows.select(*keys).schema
        )

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the duplicate keys in ``rows``. Only key hashes are shuffled to find them."""
        counts = rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
        return cls(
            _build_bitset_words(counts.filter("count > 1"), F.col("_key_hash")),
            rows.select(*keys).schema,
        )

    def stored(self) -> Self:
        """Return a materialized copy of the filter that can be reused without recomputation."""
        return replace(self, words=materialize(self.words))

    def passed(self, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the rows whose key might be in the filter. ``keys`` defaults to the filter's key column names."""
        return self._sift(rows, keys, "left_semi")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``passed``."""
        return self._sift(rows, None, "left_anti")

    def _sift(self, rows: DataFrame, keys: Sequence[str] | None, how: str) -> DataFrame:
        key_fields = zip(keys or self.key.names, self.key, strict=True)
        word_index, mask = _place(
            F.xxhash64(
                *(F.col(name).try_cast(field.dataType) for name, field in key_fields)
            )
        )
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self.words), might_contain, how)


def _build_bitset_words(rows: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _place(key_hash)
    return rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index (from the low hash bits) and its mask of three bit positions (from the high bits)."""
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
