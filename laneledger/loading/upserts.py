"""Upsert with automatic compaction, which keeps incrementally updated tables cheap to read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from laneledger.operators.joins import is_broadcastable
from laneledger.sources.store import StoredTable


def swap_rows(
    stored: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    clear: DataFrame | None,
    stamp: str | None = None,
) -> None:
    """Upsert ``rows``, then compact the affected partitions if the pending keys are too large to broadcast.

    Readers can broadcast a small set of changed keys, but a large set would force a shuffle on every read.
    """
    stored.upsert(rows, keys, clear=clear, stamp=stamp)
    if (pending_keys := stored.pending_keys()) is not None and not is_broadcastable(
        pending_keys
    ):
        stored.compact()
