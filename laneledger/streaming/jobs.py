"""Streaming jobs. Each starts and returns a query; see ``sinks.start_table_sink`` for the ``every`` trigger interval.

They reuse the batch operators unchanged, so a caught-up stream matches a full rebuild by construction.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from laneledger.operators import activity, lanes, tracking
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.joins import prefilter_by_keys
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.store import StoredTable
from laneledger.streaming.sinks import computed_once, start_table_sink, upsert_changes


def _get_loads_for_batch(loads: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prefilter loads by the batch's join keys, so that a small batch does not shuffle all loads."""
    return prefilter_by_keys(loads, batch_df.select(LOAD_ID))


def ingest_status_messages(
    events: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each message, with the number of times it was received."""
    return upsert_changes(
        tracking.deduplicate_messages(events), table, ["event_id"], every
    )


def track_milestones(
    events: DataFrame, loads: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Maintain the milestones and transit hours of each known load."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with computed_once(batch_df) as changes_df:
            table.upsert(
                tracking.filter_known_loads(
                    changes_df, _get_loads_for_batch(loads, changes_df)
                ),
                [LOAD_ID],
            )

    return start_table_sink(
        tracking.aggregate_milestones(events), table, write_batch, every
    )


def alert_late_deliveries(
    events: DataFrame,
    loads: DataFrame,
    table: StoredTable,
    all_deliveries: StoredTable,
    as_of: str | date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for late and overdue loads, deleting an alert when a message resolves it.

    A load can become overdue without any new message. Delivery times for all loads are therefore stored
    in ``all_deliveries``, and restarting with a different ``as_of`` first recomputes all alerts.
    """
    stamp = f"as of {as_of}"
    if table.stamp() not in (None, stamp):
        table.replace(
            tracking.delivery_alerts(all_deliveries.read(), loads, as_of), stamp=stamp
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with computed_once(batch_df) as changes_df:
            all_deliveries.upsert(changes_df, [LOAD_ID])
            alerts_df = tracking.delivery_alerts(
                changes_df, _get_loads_for_batch(loads, changes_df), as_of
            )
            table.upsert(alerts_df, [LOAD_ID], clear=changes_df, stamp=stamp)

    deliveries_df = tracking.aggregate_milestones(events).select(
        LOAD_ID, "delivery_appt", "actual_delivery"
    )
    return start_table_sink(deliveries_df, table, write_batch, every)


def count_daily_status(
    events: DataFrame, loads: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Maintain message counts per day and carrier.

    The table is small, so it doubles as the aggregation state: each batch is added to it. The batch ID
    is committed with the totals, which prevents a replayed batch from being counted twice.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stamp = f"batch {batch_id}"
        if table.stamp() == stamp:
            return
        counts_df = tracking.daily_status(
            batch_df, _get_loads_for_batch(loads, batch_df)
        )
        if table.exists():
            counts_df = tracking.merge_daily_status(counts_df.unionByName(table.read()))
        table.replace(counts_df, stamp=stamp)

    return start_table_sink(events, table, write_batch, every)


def cost_lane_weeks(
    bills: DataFrame,
    facilities: DataFrame,
    fiscal_days: DataFrame,
    table: StoredTable,
    every: str | None = None,
    source_version: str = "",
    years: YearPair = DEFAULT_YEARS,
) -> StreamingQuery:
    """Maintain trailer counts and spend per lane and week. A rebilled move counts once, however late the rebill."""
    costs_df = lanes.weekly_lane_costs(
        activity.classify_and_assign_lanes(bills, facilities, years), fiscal_days
    )
    return upsert_changes(costs_df, table, lanes.LANE_WEEK_KEYS, every, source_version)
