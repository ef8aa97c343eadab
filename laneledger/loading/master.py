"""Incrementally maintain the stored shipment master.

The stored table adds a ``change_kind`` column that records how a load's rows were last written: ``kept`` from
the full build, ``inserted`` for a new or changed load record, or ``replaced`` because of late-arriving data
about the load.

The table is partitioned by fiscal period. Late-arriving rows mostly affect recent loads, so even a very large batch
rewrites only a few partitions.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from laneledger.functions.rules import first_matching_label
from laneledger.loading.arrivals import read_new_files
from laneledger.loading.status_files import find_undated_messages
from laneledger.loading.upserts import swap_rows
from laneledger.operators.joins import look_up, prefilter_by_keys
from laneledger.operators.master import (
    MASTER_SOURCES,
    PER_LOAD_SOURCES,
    build_master_for_loads,
    summarize_messages,
    shipment_master,
    merge_message_updates,
)
from laneledger.session import materialize
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.layout import TableLayout
from laneledger.sources.schemas import (
    LOAD_ID,
    STATUS_EVENTS,
    conform_to_schema,
    find_missing_columns,
)
from laneledger.sources.store import StoredTable
from laneledger.sources.tables import Tables

# Sources whose new rows can be traced to specific loads. A change to any other source affects every load.
TRACEABLE_SOURCES = (*PER_LOAD_SOURCES, "freight_bills")

CURRENT_MASTER = "current_shipment_master"
LAYOUT = TableLayout(
    ("fiscal_year", "fiscal_period"), sorted_by=LOAD_ID, clock="last_updated"
)


def rebuild_master(
    table: StoredTable,
    tables: Tables,
    stamp: str | None = None,
    layout: TableLayout = LAYOUT,
) -> DataFrame:
    """Overwrite the table with a full build of the master and return the stored rows."""
    master = shipment_master(tables, count_first=True).withColumn(
        "change_kind", lit("kept")
    )
    return table.replace(master, stamp=stamp, **layout._asdict())


def apply_changes(
    table: StoredTable,
    tables: Tables,
    new_loads: DataFrame,
    *related_dfs: DataFrame,
    stamp: str | None = None,
    only_messages: bool = False,
) -> DataFrame:
    """Rebuild the loads affected by a batch, upsert their rows atomically, and return the stored rows.

    :param tables: the current source tables, including the batch.
    :param new_loads: the batch's rows from ``loads``.
    :param related_dfs: the batch's rows from other tables that reference loads, such as status messages.
    :param only_messages: whether the batch consists only of complete rows appended to ``status_events``. Requires
        that no other source changed since the last write and no message was retracted since the last full build.
        Values derived from other sources and earlier messages are then reused from the stored rows.
    """
    if only_messages:
        messages = reduce(
            DataFrame.union,
            (conform_to_schema(df, "status_events") for df in related_dfs),
        )
        message_summary = materialize(summarize_messages(messages))
        updates = merge_message_updates(
            table.history(),
            message_summary,
            find_undated_messages(tables.status_events),
        )
        # Messages never remove a load from the master, so there are no keys to delete.
        updates = updates.withColumn("change_kind", lit("replaced"))
        delete_keys = None
    else:
        load_refs = reduce(
            DataFrame.union,
            (df.select(LOAD_ID, lit(False)) for df in related_dfs),
            new_loads.select(LOAD_ID, lit(True).alias("is_new")),
        )
        change_kind = first_matching_label(
            {"inserted": bool_or("is_new")}, default="replaced"
        )
        affected_loads = materialize(
            load_refs.groupBy(LOAD_ID).agg(change_kind.alias("change_kind"))
        )
        updates = look_up(
            build_master_for_loads(tables, affected_loads, count_first=True),
            affected_loads,
            LOAD_ID,
            "inner",
        )
        delete_keys = affected_loads
    swap_rows(table, updates, [LOAD_ID], delete_keys, stamp)
    return table.read()


def update_master(
    table: StoredTable, tables: Tables, *, rebuild: bool = False
) -> DataFrame:
    """Update the stored master to match a full build from ``tables``, which must be Parquet-backed, and return it.

    Changes are detected from files added since the last call, regardless of row timestamps, and only the loads
    they reference are rebuilt. A full build runs on the first call, and whenever a file was deleted or rewritten
    or a lookup changed. The file listing is committed atomically with the rows, so an interruption cannot leave
    them inconsistent.
    """
    spark = tables.spark
    files = tables.files(*MASTER_SOURCES)
    listings = HadoopDirectory(spark, f"{table.folder}/_inputs")
    is_tracked = not rebuild and table.stamp() in listings.names()
    previous_files = (
        json.loads(listings.read_text(table.stamp())) if is_tracked else None
    )
    if files == previous_files:
        return table.read()
    stamp = f"{uuid.uuid4().hex}.json"
    listings.create_text(stamp, json.dumps(files))
    new_data = (
        read_new_files(spark, previous_files, files, TRACEABLE_SOURCES)
        if previous_files
        else None
    )
    if new_data is None:
        return rebuild_master(table, tables, stamp)
    if "freight_bills" in new_data:
        invoices = new_data["freight_bills"].select("invoice_number")
        charges = prefilter_by_keys(tables.price_charges, invoices)
        new_data["freight_bills"] = look_up(
            charges, invoices, "invoice_number", "left_semi"
        )
    # The data files of a partitioned table do not contain its partition columns.
    only_messages = new_data.keys() == {"status_events"} and not any(
        find_missing_columns(new_data["status_events"].schema, STATUS_EVENTS)
    )
    new_loads = new_data.pop("loads", tables.loads.limit(0))
    return apply_changes(
        table,
        tables,
        new_loads,
        *new_data.values(),
        stamp=stamp,
        only_messages=only_messages,
    )
