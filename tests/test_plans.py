"""Tests for the physical plan properties required to run at scale."""

import contextlib
import io
import itertools
import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from laneledger.operators import joins
from laneledger.operators.master import MASTER_SOURCES, PER_LOAD_SOURCES
from laneledger.plans.catalog import get_all_queries, discover_queries
from laneledger.sources.csv_files import read_bill_delivery
from laneledger.sources.schemas import FREIGHT_BILLS
from laneledger.sources.tables import Tables

QUERIES = get_all_queries()
RELATIONAL_QUERIES = [
    name
    for area in ("shipments", "analyses", "audits")
    for name in discover_queries(area)
]


@pytest.fixture(autouse=True)
def as_if_large(spark_settings):
    """Disable automatic broadcast joins so queries are planned as they would be for large tables."""
    with spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    ):
        yield


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [*RELATIONAL_QUERIES, "lane_cost_waterfall", "top_cost_moves", "lane_map_features"],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, tiny_dir, name):
    plan = get_query_plan(QUERIES[name](spark, tiny_dir), "formatted").split(
        "===== Subqueries"
    )[0]
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition", plan
    )


def get_executed_plan(df) -> str:
    df.toArrow()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def test_master_scans_addresses_events_and_references_once(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["shipment_master"](spark, tiny_dir))
    assert [
        len(find_file_scans(plan, table))
        for table in ("load_addresses", "status_events", "load_references")
    ] == [1, 1, 1]


def test_building_master_triggers_no_spark_jobs_at_any_size(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    tables = Tables.in_folder(spark, tiny_dir).require(*MASTER_SOURCES)
    next_job_id = spark._jsc.sc().dagScheduler().nextJobId
    job_id_before = next_job_id()
    QUERIES["shipment_master"](spark, tables)
    assert next_job_id() == job_id_before


@pytest.mark.parametrize(
    "name",
    [
        "top_lanes",
        "carrier_performance",
        "monthly_spend",
        "spot_usage",
        "origin_monthly_shipments",
        "linehaul_yearly_shipments",
    ],
)
def test_report_counts_addresses_in_one_scan_without_exploding_pairs(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert len(find_file_scans(plan, "load_addresses")) == 1
    assert "collect_list" not in plan and "address_1" not in plan


def test_report_prunes_unused_master_sources_and_columns(spark, tiny_dir):
    plan = get_query_plan(QUERIES["monthly_spend"](spark, tiny_dir))
    assert not find_file_scans(plan, "load_references") and not find_file_scans(
        plan, "freight_bills"
    )
    assert not re.findall(
        "comments|packages|activities", *find_file_scans(plan, "loads")
    )
    assert not re.findall("charge_amount", *find_file_scans(plan, "price_charges"))


def test_load_lookup_filter_is_pushed_down_to_all_per_load_scans(spark, tiny_dir):
    plan = get_query_plan(QUERIES["load_lookup"](spark, tiny_dir, load_id="42"))
    per_load_scans = [
        line
        for line in plan.splitlines()
        if "FileScan parquet [master_bol_id" in line and tiny_dir in line
    ]
    assert len(per_load_scans) == 10
    assert all("EqualTo(master_bol_id,42)" in line for line in per_load_scans)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_search_semi_joins_large_tables_before_any_shuffle(
    spark, tiny_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    lines = get_query_plan(QUERIES["bol_number_search"](spark, tiny_dir)).splitlines()
    large_tables = [
        f"/{table}.parquet" for table in (*PER_LOAD_SOURCES, "freight_bills")
    ]
    scan_indices = [
        i
        for i, line in enumerate(lines)
        if any(table in line for table in large_tables)
    ]
    assert len(scan_indices) == 11
    for i in scan_indices:
        pre_shuffle_lines = itertools.takewhile(
            lambda line: "Exchange hash" not in line, reversed(lines[:i])
        )
        assert any(
            "BroadcastHashJoin" in line and "LeftSemi" in line
            for line in pre_shuffle_lines
        )


def test_analysis_prunes_unused_nested_fields(spark, tiny_dir):
    (scan,) = find_file_scans(
        get_query_plan(QUERIES["carrier_on_time"](spark, tiny_dir)), "loads"
    )
    assert "carriers:array<struct<carrier_type:string,scac:string>>" in scan


def test_weekly_costs_scan_bills_once_with_feed_filter_pushed_down(spark, tiny_dir):
    (scan,) = find_file_scans(
        get_query_plan(QUERIES["weekly_lane_costs"](spark, tiny_dir)), "freight_bills"
    )
    assert "In(feed" in scan.partition("PushedFilters")[2]


def test_bill_rules_codegen_stays_under_jit_method_limit(
    spark, spark_settings, tiny_dir
):
    with spark_settings({"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(QUERIES["weekly_lane_costs"](spark, tiny_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_bill_delivery_codegen_stays_under_jit_method_limit(
    spark, spark_settings, tmp_path
):
    (tmp_path / "bills.csv").write_text(",".join(FREIGHT_BILLS.names))
    with spark_settings({"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(read_bill_delivery(spark, tmp_path), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_top_cost_moves_uses_partial_window_group_limit(spark, tiny_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["top_cost_moves"](spark, tiny_dir)
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, tiny_dir, monkeypatch):
    tables = Tables.in_folder(spark, tiny_dir)
    assert (
        get_query_plan(QUERIES["bill_lanes"](spark, tables)).count("BroadcastHashJoin")
        == 2
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_query_plan(QUERIES["bill_lanes"](spark, tables))


def test_skew_join_aggregate_splits_hot_key(spark, spark_settings):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with spark_settings(skew_settings):
        joined_df = joins.skew_join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_query_plan(joined_df)


def test_sources_bucketed_by_load_join_without_shuffle(spark, tiny_dir):
    tables = Tables.in_folder(spark, tiny_dir)
    bucketed = {}
    for name in PER_LOAD_SOURCES:
        getattr(tables, name).write.bucketBy(8, "master_bol_id").saveAsTable(
            f"bucketed_{name}"
        )
        bucketed[name] = spark.table(f"bucketed_{name}")
    assert "Exchange hashpartitioning" not in get_query_plan(
        QUERIES["load_facts"](spark, tables.replace(**bucketed))
    )
