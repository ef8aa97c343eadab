"""A size-bounded Bloom filter for pre-filtering rows at read time when the key set is too large to broadcast.

This is a split-block Bloom filter (Putze et al., 2007) stored as a table: each key hashes to one block and sets one bit
in each of its eight words. Building it takes one aggregation, and testing a row takes one broadcast join probe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from laneledger.session import materialize

WORD_COLUMNS = [f"_word_{index}" for index in range(8)]

# 16 bits per key gives a false positive rate of about 0.1%. The block limit caps the filter at 32 MB, or 16 million keys.
KEYS_PER_BLOCK, MOST_BLOCKS = 32, 2**19


def _build_bit_masks(columns: Sequence[str]) -> list[Column]:
    """Build the key's single-bit mask for each word, using six bits of a second hash per word."""
    key_hash = xxhash64(lit("bits"), *columns)
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(len(WORD_COLUMNS))
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]


class KeyBloomFilter:
    """A Bloom filter built in two passes over ``keys``. Exceeding its capacity only raises the false positive rate."""

    def __init__(self, keys: DataFrame, max_blocks: int = MOST_BLOCKS):
        self.columns = keys.columns
        key_hash = xxhash64(*keys.columns)
        num_blocks = min(
            keys.agg(approx_count_distinct(key_hash)).first()[0] // KEYS_PER_BLOCK + 1,
            max_blocks,
        )
        self.block = pmod(key_hash, lit(num_blocks))
        words = (
            bit_or(mask).alias(word)
            for word, mask in zip(WORD_COLUMNS, _build_bit_masks(self.columns))
        )
        self.blocks = materialize(keys.groupBy(self.block.alias("_block")).agg(*words))

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return rows with a matching key, plus some false positives. Key columns must match in name and type."""
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        bit_conditions = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(WORD_COLUMNS, _build_bit_masks(self.columns))
        )
        return df.join(
            broadcast(self.blocks), [self.block == col("_block"), *bit_conditions], how
        )
