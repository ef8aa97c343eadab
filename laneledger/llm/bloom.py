"""Bloom filter cascade: an exact membership test, as one column expression, for a known universe of keys.

The first level encodes the members. The second encodes the first level's false positives, the third the members
that are false positives of the second, and so on until none remain (Larisch et al., 2017). The first level to reject
a key determines its membership. Size is linear in the number of members and only logarithmic in the universe size.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from laneledger.session import checkpoint

# Each probe halves the false positive rate and costs 1.44 bits per encoded key.
FEWEST_PROBES, MOST_PROBES = 5, 40


def _bit_index(key: Column, depth: int, probe: Column, word_count: int) -> Column:
    return pmod(xxhash64(lit(depth), probe, key), lit(64 * word_count))


class BloomFilter(NamedTuple):
    depth: int
    probes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        # Spark constant-folds this into one array literal; ``lit`` of a list would create an expression per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.depth, probe, len(self.words))
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


class BloomFilterCascade(NamedTuple):
    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Check whether the key is a member. Keys outside the universe may produce false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = when(level.passes(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def _build_bloom_filter(
    keys_df: DataFrame, key_count: int, excluded_count: int, depth: int
) -> BloomFilter:
    """Build a filter sized for at most about ``key_count`` false positives among ``excluded_count`` other keys."""
    probes = min(
        max(math.ceil(math.log2(max(excluded_count, 1) / key_count)), FEWEST_PROBES),
        MOST_PROBES,
    )
    words = [0] * (math.ceil(key_count * probes / math.log(2) / 64) + 1)
    bit = _bit_index(col("key"), depth, col("probe"), len(words))
    nonzero_words_df = (
        keys_df.select("key", explode(sequence(lit(1), lit(probes))).alias("probe"))
        .groupBy(shiftright(bit, 6))
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
            )
        )
    )
    for word_idx, word in nonzero_words_df.collect():
        words[word_idx] = word
    return BloomFilter(depth, probes, words)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> BloomFilterCascade:
    """Build a cascade that separates ``members_df`` from the rest of ``universe_df``; both have one column, ``key``.

    The universe is scanned once, and only keys that pass the first level are shuffled. It may contain duplicates,
    and ``universe_size`` may be an estimate. The caller must bound the member count: each member adds under ten
    bytes to the query plan.
    """
    members_df = checkpoint(members_df.distinct())
    member_count = members_df.count()
    if not member_count:
        return BloomFilterCascade([])
    levels = [_build_bloom_filter(members_df, member_count, universe_size, depth=0)]
    candidates_df = universe_df.where(levels[0].passes(col("key"))).withColumn(
        "member", lit(False)
    )
    false_positives_df = checkpoint(
        candidates_df.unionByName(members_df.withColumn("member", lit(True)))
        .groupBy("key")
        .agg(F.max("member").alias("member"))
        .where(~col("member"))
    )
    excluded_df = members_df
    excluded_count = member_count
    while key_count := false_positives_df.count():
        levels.append(
            _build_bloom_filter(
                false_positives_df, key_count, excluded_count, len(levels)
            )
        )
        false_positives_df, excluded_df, excluded_count = (
            checkpoint(excluded_df.where(levels[-1].passes(col("key")))),
            false_positives_df,
            key_count,
        )
    return BloomFilterCascade(levels)
