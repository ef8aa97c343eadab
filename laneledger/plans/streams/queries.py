"""Incremental batch runs of the streaming jobs: process new files, then return the output table.

Rerunning with the same ``output_dir`` reads only the files that arrived since the last run. To run
continuously, start the job in ``laneledger.streaming.jobs`` with ``every``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.plans.costing.queries import DEFAULT_AS_OF
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables, get_staging_store, stream_table
from laneledger.streaming import jobs


def _run_until_caught_up(
    start_query: Callable[..., StreamingQuery],
    stream_df: DataFrame,
    store: Store,
    table_name: str,
) -> DataFrame:
    start_query(stream_df, table=store.table(table_name)).awaitTermination()
    return store.open(table_name)


def status_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new status messages and return the latest version of each, with the number of times it was received."""
    events_df = stream_table(spark, data_dir, "status_events")
    return _run_until_caught_up(
        jobs.ingest_status_messages,
        events_df,
        Store(spark, output_dir),
        "status_messages",
    )


def milestones_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each load's milestones and transit hours, updated incrementally from new status messages."""
    start_query = partial(
        jobs.track_milestones, loads=Tables.in_folder(spark, data_dir).loads
    )
    return _run_until_caught_up(
        start_query,
        stream_table(spark, data_dir, "status_events"),
        Store(spark, output_dir),
        "load_milestones",
    )


def daily_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return total and late-reported status message counts per carrier and day."""
    start_query = partial(
        jobs.count_daily_status, loads=Tables.in_folder(spark, data_dir).loads
    )
    return _run_until_caught_up(
        start_query,
        stream_table(spark, data_dir, "status_events"),
        Store(spark, output_dir),
        "daily_status",
    )


def late_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Return current alerts for loads that missed their delivery appointment or are overdue."""
    store = Store(spark, output_dir)
    loads_df = Tables.in_folder(spark, data_dir).loads
    start_query = partial(
        jobs.alert_late_deliveries,
        loads=loads_df,
        all_deliveries=store.table("delivery_times"),
        as_of=as_of,
    )
    return _run_until_caught_up(
        start_query,
        stream_table(spark, data_dir, "status_events"),
        store,
        "delivery_alerts",
    )


def weekly_lane_costs_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Return weekly trailers and spend per lane, updated from new bill files and rebuilt after a source reload."""
    version = "".join(
        f"-{part}"
        for part in get_staging_store(spark, data_dir, "freight_bills").versions()
    )
    bills_df = stream_table(spark, data_dir, "freight_bills")
    static_tables = Tables.in_folder(spark, data_dir)
    lookups = {
        "facilities": static_tables.facilities,
        "fiscal_days": static_tables.fiscal_days,
    }
    start_query = partial(
        jobs.cost_lane_weeks, **lookups, source_version=version, years=years
    )
    return _run_until_caught_up(
        start_query,
        bills_df,
        Store(spark, output_dir),
        f"lane_costs_to_{years.current}",
    )
