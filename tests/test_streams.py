"""Test that streaming results match a full rebuild regardless of micro-batch boundaries and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from laneledger.loading.staging import stage_bills
from laneledger.plans.catalog import discover_queries
from laneledger.plans.sql import render_equivalent_sql
from laneledger.plans.streams.queries import (
    daily_status_stream,
    late_delivery_stream,
    weekly_lane_costs_stream,
)
from laneledger.sources.schemas import SCHEMAS
from laneledger.sources.store import StoredTable
from laneledger.sources.tables import get_staging_store, stream_table
from laneledger.streaming import jobs
from laneledger.streaming.sinks import STATE_STORE_CONF
from tests.builders import (
    add_input_file,
    at,
    bag,
    bill,
    carrier,
    make_event,
    load,
    make_tables,
    plants,
    write_tables,
)
from tests.compare import assert_matches_sql

STREAMING_QUERIES = discover_queries("streams")


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_after_out_of_order_batches_and_restarts(
    spark, hostile_dir, tmp_path, monkeypatch, name
):
    source_name = (
        "freight_bills" if name == "weekly_lane_costs_stream" else "status_events"
    )
    input_dir = str(tmp_path / "in")
    for table_name in SCHEMAS.keys() - {source_name}:
        add_input_file(
            input_dir, table_name, pq.read_table(f"{hostile_dir}/{table_name}.parquet")
        )
    source_table = pq.read_table(f"{hostile_dir}/{source_name}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    batches = [source_table.take(shuffled_indices[start::3]) for start in range(3)]
    original_publish = StoredTable._publish

    def fail_before_publish(table, manifest):
        raise RuntimeError("stopped")

    def fail_after_publish(table, manifest):
        original_publish(table, manifest)
        raise RuntimeError("stopped")

    add_input_file(input_dir, source_name, batches[0])
    STREAMING_QUERIES[name](spark, input_dir, tmp_path / "out")
    add_input_file(input_dir, source_name, batches[1])
    for failing_publish in (fail_before_publish, fail_after_publish):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "_publish", failing_publish)
            STREAMING_QUERIES[name](spark, input_dir, tmp_path / "out")
    add_input_file(input_dir, source_name, batches[2])
    assert_matches_sql(
        STREAMING_QUERIES[name](spark, input_dir, tmp_path / "out"),
        render_equivalent_sql(name),
        hostile_dir,
    )


def test_alert_is_raised_updated_and_cleared(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", loads=[load("1"), load("2", master_bol_status="Cancelled")]
    )
    steps = [
        ("AB", "2026-01-31T12:00", [("overdue", 12.0)]),
        ("CD", "2026-01-31T15:00", [("late", 3.0)]),
        ("X1", "2026-01-31T12:00", []),
    ]
    for code, event_time, expected in steps:
        add_input_file(
            input_dir,
            "status_events",
            [
                make_event(load_id, code, event_time)
                for load_id in ("1", "2", "unknown")
            ],
        )
        assert bag(
            late_delivery_stream(spark, input_dir, tmp_path / "out"),
            "alert",
            "hours_late",
        ) == bag(expected)


def test_load_becomes_overdue_without_new_events(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        loads=[load("1")],
        status_events=[make_event("1", "AB", "2026-02-01")],
    )
    for as_of, expected in [("2026-02-01", []), ("2026-02-02", [("overdue", 24.0)])]:
        alerts_df = late_delivery_stream(
            spark, input_dir, tmp_path / "out", as_of=as_of
        )
        assert bag(alerts_df, "alert", "hours_late") == bag(expected)


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        status_events=[make_event("1", "AF", None, last_updated="2025-03-02")],
    )
    table = StoredTable(spark, tmp_path / "out")
    events_df = stream_table(spark, input_dir, "status_events", files_per_batch=1)
    query = jobs.ingest_status_messages(events_df, table, every="100 milliseconds")
    try:
        add_input_file(
            input_dir, "status_events", [make_event("1", "older version", None)]
        )
        query.processAllAvailable()
        assert (
            "rocksdbCommitCheckpointLatency"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert bag(table.read(), "detail_code", "times_received") == bag([("AF", 2)])
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONF] == [None, None]


def test_cost_stream_resets_after_each_reload(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", facilities=plants("A", "B"), freight_bills=[bill("1", 7)]
    )
    assert bag(
        weekly_lane_costs_stream(spark, input_dir, tmp_path / "out"),
        "fiscal_week",
        "total_spend",
    ) == bag([(1, 7)])
    for reloaded_bills in ([bill("2", 23, week=2)], []):
        bills_df = make_tables(spark, freight_bills=reloaded_bills).freight_bills
        stage_bills(get_staging_store(spark, input_dir, "freight_bills"), bills_df)
        costs_df = weekly_lane_costs_stream(spark, input_dir, tmp_path / "out")
        assert bag(costs_df, "fiscal_week", "total_spend") == bag(
            [(2, 23)] * len(reloaded_bills)
        )


def test_event_is_late_only_after_24_hours(spark, tmp_path):
    events = [
        make_event("1", "X6", "2025-03-01T00:00", last_updated="2025-03-02T00:00"),
        make_event("1", "x6", "2025-03-01T23:59:59", last_updated="2025-03-03T00:00"),
        make_event("1", "X6", None, last_updated="2025-09-09"),
        *[make_event("unknown", None, "2025-03-02T00:00", last_updated="2025-03-02")]
        * 2,
    ]
    input_dir = write_tables(
        tmp_path,
        loads=[load("1", carriers=[carrier(scac="ACME")])],
        status_events=events,
    )
    assert bag(daily_status_stream(spark, input_dir)) == bag(
        [
            (date(2025, 3, 1), "ACME", 2, 1, 1, at("2025-03-03")),
            (date(2025, 3, 2), None, 2, 0, 0, at("2025-03-02")),
        ]
    )
