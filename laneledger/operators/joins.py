"""Join helpers for lookup tables, key prefiltering, chained left joins and skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from laneledger.sources.key_filter import KeyBloomFilter
from laneledger.sources.schemas import LOAD_ID

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_LIMIT_BYTES


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated file or cache size of ``rows`` fits the broadcast limit; False if unknown."""
    return fits_broadcast(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table (e.g. calendar or facilities), using a broadcast if it is small and a shuffle otherwise."""
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        broadcast(lookup) if is_broadcastable(lookup) else lookup, keys, how
    )


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops rows with no match in ``keys`` as they are scanned.

    Small key sets use a broadcast semi join. Large ones use a Bloom filter, which keeps all rows of false-positive keys.
    Use it only as an optimization before a join that discards unmatched rows anyway.
    """
    if is_broadcastable(keys):
        return lambda rows: rows.join(broadcast(keys), keys.columns, "left_semi")
    return KeyBloomFilter(keys)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``build_key_prefilter`` to a single DataFrame."""
    return build_key_prefilter(keys)(rows)


def left_join_all(base: DataFrame, *others: DataFrame, key: str = LOAD_ID) -> DataFrame:
    """Left join each DataFrame to ``base`` on the same key; unmatched rows get nulls.

    ``base`` is shuffled once for the whole chain, and inputs already grouped by the key are not reshuffled.
    Spark eliminates the join to such an input if none of its columns are used.
    """
    for other in others:
        base = base.join(other, key, "left")
    return base


def skew_join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, which an aggregate already partitioned by the keys does not. Adding a hash of
    the keys as an extra join key forces Spark to reshuffle that (smaller) side.
    """
    key_hash = {"_key_hash": xxhash64(*keys)}
    joined = rows.withColumns(key_hash).join(
        aggregated.withColumns(key_hash), [*keys, *key_hash], how
    )
    return joined.drop(*key_hash)
