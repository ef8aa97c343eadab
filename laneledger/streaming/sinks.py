"""Streaming sinks that write to stored tables."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneledger.sources.store import StoredTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_table_sink(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    source_version: str = "",
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to ``write_batch``.

    After a restart, the last batch may be replayed with the same ID and rows. With a ``trigger_interval``
    such as ``"1 minute"``, the query runs until stopped; without one, it ends once it has caught up.
    Each ``source_version`` has its own checkpoint, so a replaced source is reprocessed from the start.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.folder}/_checkpoint{source_version}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # A query copies the session config at startup, so the settings can be restored afterwards.
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        stream_df.sparkSession, STATE_STORE_CONF
    ):
        return writer.start()


def upsert_changes(
    stream_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    trigger_interval: str | None,
    source_version: str = "",
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation as they change. They are totals, so replays are idempotent.

    The first batch overwrites the table, removing any rows from an earlier version of the source.
    """

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(changes_df)
        else:
            table.upsert(changes_df, keys)

    return start_table_sink(
        stream_df, table, write_batch, trigger_interval, source_version
    )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a reused micro-batch, so that its state is updated once and its size is known."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()
