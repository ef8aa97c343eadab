"""Test incremental updates and data skipping on the stored shipment master."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, input_file_name

from laneledger.functions.times import utc_timestamp_literal
from laneledger.loading import master_search
from laneledger.loading.master import (
    LAYOUT,
    apply_changes,
    rebuild_master,
    update_master,
)
from laneledger.loading.status_files import load_status_files
from laneledger.operators import address_parts, joins, reports
from laneledger.operators.master import (
    MASTER_COLUMNS,
    select_core_columns,
    shipment_master,
)
from laneledger.operators.reports import REFERENCE_NUMBER_COLUMNS
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.csv_files import write_extract
from laneledger.sources.store import Store, StoredTable
from laneledger.sources.tables import Tables, read_accepted_rows
from tests.builders import (
    add_input_file,
    address,
    bag,
    make_event,
    load,
    make_tables,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_plans import get_query_plan

NUM_LOADS = 60_000


def count_scanned_rows(df) -> int:
    """Sum the output rows of all scan nodes. The plan must already be executed and contain no shuffles."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def make_sequential_loads(
    spark, num_loads: int, order: str = "if(id % 3 = 0, 'SO' || id * 7, NULL)"
):
    return spark.range(num_loads, numPartitions=4).selectExpr(
        "string(100000 + id) AS master_bol_id",
        "nullif(int(id % 2), 0) AS fiscal_year",
        "int(id % 3) AS fiscal_period",
        "if(id % 2 = 0, NULL, timestamp_micros(id)) AS last_updated",
        "if(id % 5 = 0, 'LH', 'IB') || id * 17 AS bol_number",
        "string(id * 13) AS pro_number",
        "if(id = 7, 'Yard\\né😀 50%_', '') AS po_number",
        "string(NULL) AS sap_bol_number",
        f"{order} AS order_number",
    )


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(
        make_sequential_loads(spark, NUM_LOADS),
        **LAYOUT._replace(row_group_bytes=64 * 1024)._asdict(),
    )
    return table


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame written to a stored table during the test."""
    plans, original_write = [], StoredTable._write

    def record_plan_and_write(table, df, *args):
        plans.append(get_query_plan(df, "formatted"))
        return original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", record_plan_and_write)
    return plans


def test_batch_too_large_to_broadcast_rewrites_only_affected_partitions(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = Tables.in_folder(spark, small_dir)
    target = StoredTable(spark, tmp_path)
    loads = tables.loads
    events = tables.status_events
    is_early = col("last_updated") < utc_timestamp_literal("2025-12-01")
    before_df = rebuild_master(
        target,
        tables.replace(
            loads=loads.where(is_early), status_events=events.where(is_early)
        ),
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    after_df = apply_changes(
        target, tables, loads.where(~is_early), events.where(~is_early)
    )
    assert_same_rows(after_df.drop("change_kind"), shipment_master(tables))

    old_files, new_files = (
        set(bag(df.select(*LAYOUT.partition_by, input_file_name())))
        for df in (before_df, after_df)
    )
    changed_partitions = set(
        bag(after_df.where("change_kind != 'kept'"), *LAYOUT.partition_by)
    )
    assert {file[:2] for file in new_files - old_files} == changed_partitions
    assert len(new_files & old_files) > 2 * len(changed_partitions)


def test_load_lookup_scans_only_matching_row_group(stored):
    match_df, no_match_df = (
        master_search.find_load(stored, load_id) for load_id in ("130000", "130000x")
    )
    assert [row.pro_number for row in match_df.collect()] == [
        "390000"
    ] and no_match_df.collect() == []
    assert (
        0 < count_scanned_rows(match_df) < NUM_LOADS / 20
        and count_scanned_rows(no_match_df) == 0
    )


def test_index_search_matches_full_scan_before_and_after_updates(spark, stored):
    def assert_matches_full_scan(*fragments: str) -> None:
        for fragment in fragments:
            expected = bag(
                reports.fragment_search(
                    stored.read(), REFERENCE_NUMBER_COLUMNS, fragment
                ),
                "master_bol_id",
            )
            assert (
                bag(master_search.find_references(stored, fragment), "master_bol_id")
                == expected
            )

    assert_matches_full_scan("so21007", "39000", "yARD\né😀", "_", "É", "00", "")
    result_df = master_search.find_references(stored, "yard")
    assert (
        len(result_df.collect()) == 1 and count_scanned_rows(result_df) < NUM_LOADS / 20
    )

    for search_args in [
        ("LH85085|IB51|ib68", ["%10199%", "IB5555%2"]),
        ("LH8.", []),
        ("IB17", ["%7"]),
    ]:
        expected = bag(
            reports.bol_number_search(stored.read(), *search_args), "bol_number"
        )
        assert (
            expected
            and bag(master_search.find_bol_numbers(stored, *search_args), "bol_number")
            == expected
        )

    initial_index_files = set(master_search.index_references(stored)[0].inputFiles())
    stored.upsert(
        make_sequential_loads(spark, 4, order="'late' || id"), ["master_bol_id"]
    )
    assert_matches_full_scan("SO21", "LATE3")
    stored.compact()
    assert_matches_full_scan("late", "SO0")
    assert initial_index_files < set(
        master_search.index_references(stored)[0].inputFiles()
    )


def test_freshness_uses_aggregate_pushdown_on_current_partitions(spark, stored):
    def uses_aggregate_pushdown() -> bool:
        freshness_df = master_search.get_master_freshness(stored)
        assert_same_rows(freshness_df, reports.master_freshness(stored.read()))
        return (
            "PushedAggregation: [MAX(_clock), COUNT(*), COUNT(order_number)]"
            in get_query_plan(freshness_df)
        )

    assert uses_aggregate_pushdown()
    stored.upsert(
        make_sequential_loads(spark, 2, order="repeat('long', 5000)"), ["master_bol_id"]
    )
    assert not uses_aggregate_pushdown()
    stored.compact()
    assert uses_aggregate_pushdown()
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_new_events_update_master_without_reading_other_sources(
    spark, tmp_path, monkeypatch, written_plans, broadcast_limit
):
    def make_events(load_id: str, code: str, *reasons: str | None) -> list[dict]:
        return [
            make_event(
                load_id, code, f"2025-03-0{len(reasons)}", status_reason_code=reason
            )
            for reason in reasons
        ]

    input_dir = write_tables(
        tmp_path / "in",
        loads=[load(load_id, drop_earliest="2025-03-01") for load_id in "11234"],
        load_addresses=[
            address(load_id, "shipper", state_province="AA") for load_id in "11234"
        ],
        status_events=make_events("1", "AF", None, "A")
        + make_events("1", "X1", "B", "C")
        + make_events("3", "AF", "A", "B"),
    )
    target = StoredTable(spark, tmp_path / "master")
    update_master(target, Tables.in_folder(spark, input_dir))
    written_plans.clear()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    for events in (
        make_events("1", "AF", "D")
        + make_events("2", "X1", "A")
        + make_events("9", "AF", "A"),
        make_events("2", "X1", None, "B"),
    ):
        add_input_file(input_dir, "status_events", events)
        master_df = update_master(target, Tables.in_folder(spark, input_dir))
    assert_same_rows(
        master_df.drop("change_kind"),
        shipment_master(Tables.in_folder(spark, input_dir)),
    )
    expected_counts = {
        ("1", "replaced"): 24,
        ("2", "replaced"): 3,
        ("3", "kept"): 2,
        ("4", "kept"): 1,
    }
    assert bag(master_df, "master_bol_id", "change_kind") == expected_counts
    assert written_plans and not any("load_addresses" in plan for plan in written_plans)


def test_incremental_updates_read_each_delivery_once(spark, tmp_path, files_read):
    addresses = [address("1", "shipper", state_province="AA")]
    sources = Tables.in_folder(
        spark,
        write_tables(tmp_path / "in", loads=[load("1")], load_addresses=addresses),
    )
    delivery_store = Store(spark, tmp_path / "deliveries")
    target = StoredTable(spark, tmp_path / "master")

    def get_current_tables() -> Tables:
        return sources.replace(
            status_events=read_accepted_rows(delivery_store, "status_events")
        )

    update_master(target, get_current_tables())
    for code, day in (("AF", "2025-03-01"), ("X1", "2025-03-02")):
        write_extract(
            make_tables(
                spark, status_events=[make_event("1", code, day)]
            ).status_events,
            tmp_path / day,
        )
        load_status_files(delivery_store, tmp_path / day)
        master_df = update_master(target, get_current_tables())
    assert bag(master_df, "transit_hrs") == bag([(24,)])
    assert [
        files_read[path] for path in get_current_tables().status_events.inputFiles()
    ] == [1, 1]


def test_incremental_updates_match_full_build_across_event_sequences(spark, tmp_path):
    days = (None, "2025-03-01", "2025-03-02")
    reasons = (None, "", "A")
    variants = [
        None,
        ("X6", days[1], "A"),
        (None, None, None),
        *itertools.product(("AF", "X1"), days, reasons),
    ]
    variants += itertools.product(("AA", "AB", "CD"), days[1:], [None])
    sequences = {
        str(i): sequence
        for i, sequence in enumerate(
            itertools.product(variants, variants, variants[::5])
        )
    }

    def make_batch(index: int) -> list[dict]:
        specs = [
            (load_id, *sequence[index])
            for load_id, sequence in sequences.items()
            if sequence[index]
        ]
        specs += [specs[-1], (None, "AF", days[1], "A"), ("unknown", "X1", None, None)]
        return [
            make_event(load_id, code, day, status_reason_code=reason)
            for load_id, code, day, reason in specs
        ]

    load_ids = [*sequences, "100", None]
    addresses = [
        address(load_id, "shipper", state_province="AA") for load_id in load_ids
    ]
    input_dir = write_tables(
        tmp_path / "in",
        loads=[*map(load, load_ids)],
        load_addresses=addresses,
        status_events=make_batch(0),
    )
    target = StoredTable(spark, tmp_path / "master")
    update_master(target, Tables.in_folder(spark, input_dir))
    for events in (make_batch(1), [], make_batch(2)):
        add_input_file(input_dir, "status_events", events)
        master_df = update_master(target, Tables.in_folder(spark, input_dir))
    full_build_sql = f"SELECT {', '.join(MASTER_COLUMNS)} FROM ({render_equivalent_sql('published_master')})"
    assert_matches_sql(master_df.drop("change_kind"), full_build_sql, input_dir)
    unchanged_ids = [
        (load_id,) for load_id, sequence in sequences.items() if not any(sequence[1:])
    ]
    assert bag(master_df.where("change_kind = 'kept'"), "master_bol_id") == bag(
        unchanged_ids
    )


def test_update_supports_events_partitioned_by_detail_code(spark, tmp_path):
    addresses = [address("1", "shipper", state_province="AA")]
    sources = Tables.in_folder(
        spark,
        write_tables(tmp_path / "in", loads=[load("1")], load_addresses=addresses),
    )
    events_dir = str(tmp_path / "messages")
    target = StoredTable(spark, tmp_path / "master")
    for code, day in (("AF", "2025-03-01"), ("X1", "2025-03-02")):
        events_df = make_tables(
            spark, status_events=[make_event("1", code, day)]
        ).status_events
        events_df.write.parquet(events_dir, mode="append", partitionBy="detail_code")
        master_df = update_master(
            target, sources.replace(status_events=spark.read.parquet(events_dir))
        )
    assert bag(master_df, "transit_hrs", "change_kind") == bag([(24, "replaced")])


@pytest.mark.parametrize("rows_per_cell, has_cells", [(10**12, False), (20, True)])
def test_full_build_salts_only_skewed_loads(
    spark, hostile_dir, tmp_path, monkeypatch, written_plans, rows_per_cell, has_cells
):
    monkeypatch.setattr(address_parts, "ROWS_PER_CELL", rows_per_cell)
    tables = Tables.in_folder(spark, hostile_dir)
    assert_same_rows(
        rebuild_master(StoredTable(spark, tmp_path), tables).drop("change_kind"),
        shipment_master(tables),
    )
    assert ["strides" in plan for plan in written_plans] == [has_cells]


def test_master_built_with_count_first_supports_column_pruning(spark, hostile_dir):
    master_df = shipment_master(Tables.in_folder(spark, hostile_dir), count_first=True)
    assert_matches_sql(
        select_core_columns(master_df),
        render_equivalent_sql("shipment_master"),
        hostile_dir,
    )


def test_batch_skips_salting_when_skewed_load_is_unchanged(
    spark, tmp_path, written_plans
):
    addresses = [
        address("1", "consignee", state_province="AA", city=str(i)) for i in range(15)
    ]
    addresses += [
        address("2", "consignee", state_province=state)
        for state in ("AA", "AA", "BB", None)
    ]
    tables = Tables.in_folder(
        spark,
        write_tables(
            tmp_path / "in", loads=[load("1"), load("2")], load_addresses=addresses
        ),
    )
    target = StoredTable(spark, tmp_path / "master")
    is_new = col("master_bol_id") == "2"
    rebuild_master(target, tables.replace(loads=tables.loads.where(~is_new)))
    master_df = apply_changes(target, tables, tables.loads.where(is_new))
    assert bag(master_df, "master_bol_id", "change_kind") == {
        ("1", "kept"): 15,
        ("2", "inserted"): 3 * 3,
    }
    assert ["strides" in plan for plan in written_plans] == [True, False]


def test_full_build_joins_structs_and_flattens_them_once(
    spark, tmp_path, written_plans
):
    addresses = [address("1", "shipper", state_province="AA")]
    tables = Tables.in_folder(
        spark,
        write_tables(tmp_path / "in", loads=[load("1")], load_addresses=addresses),
    )
    master_df = rebuild_master(StoredTable(spark, tmp_path / "master"), tables)
    assert bag(master_df, "master_bol_id", "origin_state") == bag([("1", "AA")])
    assert (
        max(map(int, re.findall(r"Input \[(\d+)\]", *written_plans)))
        < len(master_df.columns) / 2
    )


def test_index_writes_all_ngrams_to_bounded_files_without_range_shuffle(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(master_search, "ROWS_PER_INDEX_FILE", 25)
    table = StoredTable(spark, tmp_path)
    rows = table.replace(
        make_sequential_loads(spark, 90, order="array_join(sequence(0, id), '😀')")
    ).collect()
    indexed_values = [
        (row.master_bol_id, row[name] or "")
        for row in rows
        for name in master_search.INDEXED_COLUMNS
    ]
    expected = {
        (text[start : start + 3].translate(master_search.ASCII_UPPER_TABLE), load_id)
        for load_id, text in indexed_values
        for start in range(len(text))
    }
    postings_df, _ = master_search.index_references(table)
    assert set(bag(postings_df)) == expected and len(postings_df.inputFiles()) == 4
    assert not any("rangepartitioning" in plan for plan in written_plans)
