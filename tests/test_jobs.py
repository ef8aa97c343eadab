"""Tests for the scheduled jobs, their restart behavior, and the CLI."""

import pyarrow.parquet as pq
import pytest

from laneledger import cli
from laneledger.operators.master import MASTER_COLUMNS, select_core_columns
from laneledger.plans.catalog import get_all_queries
from laneledger.plans.refresh.queries import interfacility_refresh, shipment_reports_run
from laneledger.plans.refresh.shared import update_shared_results
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.csv_files import write_extract
from laneledger.sources.schemas import SchemaError
from laneledger.sources.store import Store, StoredTable
from laneledger.sources.tables import Tables
from tests.builders import (
    add_input_file,
    address,
    make_arrow_table,
    bag,
    bill,
    make_event,
    goods,
    load,
    make_tables,
    plants,
    make_reference,
    write_tables,
)
from tests.compare import assert_matches_sql


class Stopped(Exception):
    pass


class PublishRecorder(list):
    """Record published table names. The ``stop_at`` table fails after its files are written, before publishing."""

    stop_at = None


@pytest.fixture
def published(monkeypatch):
    recorder = PublishRecorder()
    original_publish = StoredTable._publish

    def publish_and_record(table, manifest):
        name = table.folder.rpartition("/")[2]
        if name == recorder.stop_at:
            raise Stopped
        original_publish(table, manifest)
        recorder.append(name)

    monkeypatch.setattr(StoredTable, "_publish", publish_and_record)
    return recorder


@pytest.mark.parametrize(
    "job, stops",
    [
        (
            interfacility_refresh,
            ["linehaul_activity", "interfacility_weekly", "golive_period_summary"],
        ),
        (shipment_reports_run, ["shipment_master", "spot_usage"]),
    ],
)
def test_restarted_job_publishes_each_output_once(
    spark, tiny_dir, tmp_path, published, job, stops
):
    for published.stop_at in stops:
        with pytest.raises(Stopped):
            job(spark, tiny_dir, tmp_path)
    published.stop_at = None
    for _ in range(2):
        assert_matches_sql(
            job(spark, tiny_dir, tmp_path),
            render_equivalent_sql(job.__name__),
            tiny_dir,
        )
    assert sorted(published) == Store(spark, tmp_path).names()


def test_stored_outputs_match_equivalent_sql(spark, small_dir, tmp_path):
    shipment_reports_run(spark, small_dir, tmp_path)
    interfacility_refresh(spark, small_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert len(store.names()) == 13 + 6
    for name in store.names():
        df = store.open(name)
        is_extract = set(MASTER_COLUMNS) <= set(df.columns)
        assert_matches_sql(
            select_core_columns(df) if is_extract else df,
            render_equivalent_sql(name),
            small_dir,
        )


def test_searches_share_one_scan_and_master_is_not_recounted(
    spark, tmp_path, files_read
):
    load_ids = ["1", "1", "2", "3", "4", "5", None]
    references = [
        ("1", "BOL", "LH7"),
        ("1", "PRO", "x9"),
        ("2", "PRO", "X9"),
        ("4", "BOL", ""),
        ("5", "BOL", None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        loads=[*map(load, load_ids)],
        load_addresses=[
            address(load_id, "shipper", state_province="AA") for load_id in load_ids
        ],
        load_references=[
            make_reference(*reference)
            for reference in [*references, (None, "BOL", "LH7")]
        ],
    )
    counts_df = shipment_reports_run(
        spark,
        data_dir,
        tmp_path,
        bol_pattern="LH7",
        reference_fragment="x9",
        load_id="3",
    )
    store = Store(spark, tmp_path)
    duplicates = [("1",)] * 4
    assert bag(store.open("bol_number_search"), "master_bol_id") == bag(duplicates)
    assert bag(store.open("reference_search"), "master_bol_id") == bag(
        [*duplicates, ("2",)]
    )
    assert bag(store.open("load_lookup"), "master_bol_id") == bag([("3",)])
    assert {
        ("shipment_master", 8),
        ("reference_search", 5),
        ("dc_pair_extract", 0),
    } <= set(bag(counts_df))

    master_files = store.open("shipment_master").inputFiles()
    # Five summaries, the direction extract, and one scan shared by the four searches and the two shipment counts.
    assert max(files_read[path] for path in master_files) == 5 + 1 + 1
    assert not set(master_files) & set(counts_df.inputFiles())


def test_row_matching_search_and_count_appears_once_per_output(spark, tmp_path):
    load_ids = ["1", "1", "2", "3", "4", None]
    bol_numbers = {"1": "LH7", "2": "LH8", "3": "LH7", "4": None, None: "LH7"}
    cities = {"1": "Aby", "2": None, "3": "Aby", "4": "ABY", None: "Aby"}
    data_dir = write_tables(
        tmp_path / "in",
        loads=[*map(load, load_ids)],
        load_addresses=[
            address(key, "shipper", state_province="AA", city=city)
            for key, city in cities.items()
        ],
        load_references=[
            make_reference(key, "BOL", bol_number)
            for key, bol_number in bol_numbers.items()
        ],
        status_events=[
            make_event(key, "AF", "2025-03-04 10:00") for key in ("1", "2", "4", None)
        ],
    )
    shipment_reports_run(
        spark, data_dir, tmp_path, bol_pattern="LH7", origin_cities=["aby"]
    )
    store = Store(spark, tmp_path)
    assert bag(store.open("bol_number_search"), "master_bol_id") == bag(
        [("1",), ("1",), ("3",)]
    )
    assert bag(store.open("origin_monthly_shipments")) == bag([("2025/03", None, 3)])
    assert bag(store.open("linehaul_yearly_shipments")) == bag([(2025, "AA", None, 3)])


def test_new_input_or_as_of_date_rebuilds_dependent_outputs(spark, tmp_path, published):
    data_dir = write_tables(
        tmp_path / "in", facilities=plants("A", "B"), freight_bills=[bill("1", 10)]
    )
    interfacility_refresh(spark, data_dir, tmp_path / "out")
    published.clear()
    interfacility_refresh(spark, data_dir, tmp_path / "out", as_of="2025-01-01")
    assert len(published) == 4 and "linehaul_activity" not in published
    add_input_file(data_dir, "freight_bills", [bill("2", 5)])
    totals = bag(
        interfacility_refresh(spark, data_dir, tmp_path / "out", as_of="2025-01-01")
    )
    assert {
        ("linehaul_activity", 2, 15.0),
        ("lane_cost_waterfall", 1, 15.0),
        ("sto_activity", 0, 0.0),
    } <= set(totals)


@pytest.mark.parametrize(
    "job, table",
    [(interfacility_refresh, "lane_rollouts"), (shipment_reports_run, "state_regions")],
)
def test_all_schemas_are_validated_before_any_write(spark, tmp_path, job, table):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        make_arrow_table(table, []).remove_column(0),
        f"{data_dir}/{table}.parquet/part-000.parquet",
    )
    with pytest.raises(SchemaError, match=table):
        job(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_query_parameter_types_are_inferred_from_defaults():
    queries = get_all_queries()
    assignments = [
        "lane_count=3",
        "directions=IB,LH",
        "load_id=007",
        "linehaul_mode=LTL",
    ]
    expected = {
        "lane_count": 3,
        "directions": ("IB", "LH"),
        "load_id": "007",
        "linehaul_mode": "LTL",
    }
    assert (
        cli.parse_query_parameters(queries["shipment_reports_run"], assignments)
        == expected
    )
    assert cli.parse_query_parameters(
        queries["latest_invoice"], ["undated_first=false"]
    ) == {"undated_first": False}
    with pytest.raises(SystemExit, match="hours"):
        cli.parse_query_parameters(queries["tracking_gaps"], ["minutes=5"])


def test_reloaded_bills_reach_published_result_queried_by_sql(spark, tmp_path, capsys):
    bills = [bill("1", 100, year=2024), bill("2", 7)]
    data_dir = write_tables(
        tmp_path / "in", facilities=plants("A", "B"), freight_bills=bills
    )
    delivery_dir = str(tmp_path / "delivery")
    output_dir = str(tmp_path / "out")
    write_extract(
        make_tables(spark, freight_bills=[bill("3", 23)]).freight_bills, delivery_dir
    )
    cli.main(["reload-staging", "--data", data_dir, "--delivery", delivery_dir], spark)
    cli.main(
        ["run", "weekly_lane_costs", "--data", data_dir, "--output", output_dir], spark
    )
    capsys.readouterr()
    cli.main(
        [
            "sql",
            "--output",
            output_dir,
            "SELECT sum(total_spend) FROM weekly_lane_costs",
        ],
        spark,
    )
    assert "123.0000" in capsys.readouterr().out


def test_rerun_supersedes_previous_version_and_can_be_shared(
    spark, tiny_dir, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    for _ in range(2):
        cli.main(["run", "map_center", "--data", tiny_dir, *output_args], spark)
    capsys.readouterr()
    cli.main(["superseded", *output_args], spark)
    assert capsys.readouterr().out.split() == [
        str(path) for path in tmp_path.glob("map_center/0000000001-*")
    ]
    cli.main(["share", *output_args, "--database", "default", "map_center"], spark)
    assert spark.newSession().table("default.map_center").count() == 1


def test_comparison_years_are_configurable(spark, tmp_path):
    bills = [bill("1", 1000, year=2024), bill("2", 10), bill("3", 25, year=2026)]
    data_dir = write_tables(
        tmp_path / "in", facilities=plants("A", "B"), freight_bills=bills
    )
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "interfacility_refresh",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--set",
            "years=2025,2026",
        ],
        spark,
    )
    waterfall_df = Store(spark, output_dir).open("lane_cost_waterfall")
    assert bag(
        waterfall_df, "lane", "cost_2025", "cost_2026", "total_cost_diff"
    ) == bag([("A-B", 10, 25, 15)])


def test_late_arriving_rows_rebuild_only_affected_shared_results(
    spark, tmp_path, published
):
    bills = [bill("1", 10, year=2024), bill("2", 20)]
    volumes = [goods(1, year=2024), goods(1)]
    costing_inputs = {"freight_bills": bills, "lane_volumes": volumes}
    shipment_inputs = {
        "loads": [load("1")],
        "load_addresses": [address("1", "shipper", state_province="AA")],
    }
    data_dir = write_tables(
        tmp_path / "in",
        facilities=plants("A", "B"),
        **costing_inputs,
        **shipment_inputs,
    )
    output_args = ["--output", str(tmp_path / "out")]
    reader_session = spark.newSession()
    cli.main(["update-shared", "--data", data_dir, *output_args], spark)
    cli.main(
        [
            "share",
            *output_args,
            "--database",
            "default",
            "shipment_master",
            "lane_cost_waterfall",
        ],
        spark,
    )

    published.clear()
    add_input_file(
        data_dir, "price_charges", [{"master_bol_id": "1", "total_amount": "100"}]
    )
    cli.main(["update-shared", "--data", data_dir, *output_args], spark)
    assert published == ["shipment_master"]
    assert bag(
        reader_session.table("default.shipment_master"), "total_invoice_amount"
    ) == bag([(100,)])

    add_input_file(data_dir, "lane_volumes", [goods(4)])
    cli.main(["update-shared", "--data", data_dir, *output_args], spark)
    assert bag(reader_session.table("default.lane_cost_waterfall"), "cogs_2025") == bag(
        [(5,)]
    )
    assert bag(
        Store(reader_session, output_args[1]).open("lane_mix_waterfall"), "cogs_2025"
    ) == bag([(5,)])


@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir"])
def test_shared_waterfalls_scan_lane_volumes_once(
    spark, request, tmp_path, files_read, data
):
    data_dir = request.getfixturevalue(data)
    store = Store(spark, tmp_path)
    tables = Tables.in_folder(spark, data_dir)
    update_shared_results(store, tables)
    for name in ("lane_cost_waterfall", "lane_mix_waterfall"):
        assert_matches_sql(store.open(name), render_equivalent_sql(name), data_dir)
    assert {files_read[path] for path in tables.lane_volumes.inputFiles()} == {1}


def test_cli_loads_status_files_and_feed_extracts(spark, tmp_path, capsys):
    data_args = ["--data", write_tables(tmp_path / "in")]
    status_dir = str(tmp_path / "status")
    feeds_dir = str(tmp_path / "feeds")
    tables = make_tables(
        spark,
        status_events=[
            make_event("1", "AF", "2025-03-01"),
            make_event("1", "AF", None),
        ],
    )
    write_extract(tables.status_events, status_dir)
    spark.range(1).selectExpr("'7' AS BOL").write.parquet(f"{feeds_dir}/manual.parquet")
    cli.main(
        ["load-status", *data_args, "--delivery", status_dir, "--name", "first"], spark
    )
    capsys.readouterr()
    cli.main(["show-quarantine", *data_args], spark)
    cli.main(
        [
            "stage-extracts",
            *data_args,
            "--delivery",
            feeds_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    stdout = capsys.readouterr().out
    assert "no_time" in stdout and "manual|unknown_feed" in stdout
    assert Tables.in_folder(spark, data_args[1]).status_events.count() == 1
