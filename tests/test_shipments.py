"""Test the shipment master, its component queries and its reports against hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from laneledger.operators import address_parts, master
from laneledger.plans.audits.queries import master_fanout_audit
from laneledger.plans.reports import queries as reports
from laneledger.plans.shipments import queries as shipments
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.schemas import SchemaError
from tests.builders import (
    address,
    at,
    bag,
    carrier,
    make_event,
    load,
    make_tables,
    collect_single_row,
    collect_dicts,
    make_reference,
)
from tests.compare import assert_matches_sql


def make_charge(
    load_id: str,
    invoice: str | None,
    invoice_date: str | None,
    amount: str | None = "10",
    **columns,
) -> dict:
    header = {
        "master_bol_id": load_id,
        "invoice_number": invoice,
        "invoice_date": invoice_date,
        "total_amount": "100",
    }
    return {**header, "charge_amount": amount, **columns}


@pytest.fixture(scope="module")
def tables(spark):
    """Build three loads: 1 is complete, 2 causes join fan-out, and 3 has no origin or destination state."""
    truck = carrier(
        scac="AAAA", carrier_mode="Truckload", distance="50", service_days="1.5"
    )
    dates = {
        "created_date_timestamp": "2025-01-01",
        "drop_earliest": "2025-03-03",
        "drop_latest": "2025-03-04",
    }
    return make_tables(
        spark,
        loads=[
            load(
                "1",
                **dates,
                master_bol_status="Delivered",
                carriers=[truck],
                shipments=[{"actual_weight": "400"}],
            ),
            load(
                "2",
                **dates,
                shipments=[{"shipment_id": "a"}, None, {"shipment_id": "a"}],
            ),
            load("3", **dates),
        ],
        load_addresses=[
            address(
                "1", "shipper", site_name="Alpha", city="St Orlen", state_province="AA"
            ),
            address(
                "1",
                "consignee",
                site_name="Shop",
                city="Bay",
                state_province="ZZ",
                location_code="L1",
            ),
            address("2", "shipper", site_name="Alpha", state_province=""),
            address("2", "shipper", site_name="Alpha"),
            address("3", "shipper"),
            address("3", "billto", state_province="AA"),
        ],
        load_references=[
            make_reference("1", "BOL", "IB77"),
            make_reference("1", "Spot Quote Carrier", "Yes"),
            make_reference("2", "BOL", "LH78"),
            make_reference("2", "PO Number", "b/c"),
            make_reference("2", "PO Number", "a"),
        ],
        status_events=[
            make_event("1", "AF", "2025-03-01T00:30"),
            make_event("1", "CD", "2025-03-02T12:30"),
            make_event("2", "AF", "2025-03-01", status_reason_code="NS"),
            make_event("2", "AF", "2025-03-01"),
        ],
        price_charges=[
            make_charge("1", "I1", "2025-03-05", settlement_total="99.5"),
            make_charge("2", "I2", None),
        ],
        freight_bills=[{"feed": "other", "invoice_number": "I1", "invoice_gl": "5000"}],
        facilities=[
            {
                "site_name": "Alpha",
                "plant_id": "QV11",
                "loc_code": "L1",
                "cc_report": "C1",
            }
        ]
        * 2,
    )


def test_simple_load_produces_one_complete_row(spark, tables):
    expected = {
        "origin_plant_id": "QV11",
        "dest_plant_id": "-",
        "rp_region": "No Region",
        "reporting_cc": "C1",
        "lane_state_to_state": "AA-ZZ",
        "lane_description": "St Orlen, AA to Bay, ZZ",
        "service_days": 2,
        "cost_per_mile": 2.0,
        "gl_acc": "5000",
        "po_number": "",
        "direction": "IB",
        "transit_hrs": 36.0,
        "package_count": None,
        "fiscal_year": 2025,
        "fiscal_period": 2,
    }
    assert (
        expected.items()
        <= collect_single_row(reports.load_lookup(spark, tables, load_id="1")).items()
    )
    assert len(spark.table("load_lookup").columns) == 103


def test_joins_fan_out_and_rows_without_state_are_dropped(spark, tables):
    master_df = shipments.shipment_master(spark, tables)
    actual = bag(
        master_df, "master_bol_id", "p_late_reason", "origin_plant_id", "rp_region"
    )
    assert actual == bag(
        [
            ("1", None, "QV11", "No Region"),
            *[("2", None, None, None), ("2", "NS", None, None)] * 2,
        ]
    )
    assert [
        row["master_bol_id"]
        for row in collect_dicts(master.sort_newest_first(master_df))
    ] == list("12222")


def test_salting_loads_preserves_results(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(address_parts, "ROWS_PER_CELL", 2)
    assert_matches_sql(
        shipments.shipment_master(spark, hostile_dir),
        render_equivalent_sql("shipment_master"),
        hostile_dir,
    )


@pytest.mark.parametrize(
    "consignees, mode, expected",
    [
        ([address("1", "consignee")] * 1001, "Truckload", 3 * 1001),
        (
            [address("1", "consignee", site_name=str(i)) for i in range(1001)],
            "LTL",
            3 * 1001,
        ),
        (
            [address("1", "consignee", site_name=str(i)) for i in range(40)],
            "Truckload",
            3 * 40 * 40,
        ),
    ],
    ids=["equal", "different", "different with plants"],
)
def test_skewed_load_is_spread_across_partitions(
    spark, monkeypatch, consignees, mode, expected
):
    monkeypatch.setattr(address_parts, "ROWS_PER_CELL", 20)
    addresses = [address("1", "shipper", state_province="AA")] * 3 + consignees
    tables = make_tables(
        spark,
        loads=[load("1", carriers=[carrier(carrier_mode=mode)])],
        load_addresses=addresses,
    )
    actual = bag(
        shipments.shipment_master(spark, tables).select(
            spark_partition_id(), "dest_site_name"
        )
    )
    rows_per_partition, rows_per_site = (
        Counter(column) for column in zip(*actual.elements())
    )
    assert (
        rows_per_partition.total() == expected and len(set(rows_per_site.values())) == 1
    )
    assert max(rows_per_partition.values()) < expected / 4


def test_carrier_performance_counts_master_rows_in_calendar_year(spark):
    def make_carrier_load(load_id, created_at, weights, service_days, name="Acme"):
        carriers = [
            carrier(carrier_name=name, scac=name and "ACME", service_days=service_days)
        ]
        shipment_rows = [{"actual_weight": weight} for weight in weights]
        return load(
            load_id,
            created_date_timestamp=created_at,
            carriers=carriers,
            shipments=shipment_rows,
        )

    loads = [
        make_carrier_load("1", "2025-01-01 00:00:00", ["50", "0"], "1"),
        make_carrier_load("2", "2025-12-31 23:59:59", ["20"], "6"),
        make_carrier_load("3", "2026-01-01 00:00:00", ["1"], "9"),
        make_carrier_load("4", "2025-06-01", [None], None, name=None),
        make_carrier_load("5", "2025-06-01", ["1"], "9"),
    ]
    tables = make_tables(
        spark,
        loads=loads,
        load_addresses=[
            address(load_id, "shipper", state_province="AA") for load_id in "112345"
        ],
        price_charges=[
            *(make_charge(load_id, "I", None) for load_id in "1234"),
            make_charge("5", "I", None, total_amount="0"),
        ],
    )
    assert bag(reports.carrier_performance(spark, tables)) == bag(
        [
            ("Acme", "ACME", 5, (2 + 2 + 5) / 3, (4 * 1 + 6) / 5, 500.0),
            (None, None, 1, None, None, 100.0),
        ]
    )


def test_lane_types_and_freshness(spark):
    loads = [
        load("1", load_owner="desk"),
        load("2", load_owner="desk"),
        load("3", last_updated="2025-04-01"),
    ]
    addresses = [
        address(load_id, "shipper", state_province="AA", addr_type="DC")
        for load_id in "1123"
    ]
    addresses += [
        address("1", "consignee", addr_type=addr_type) for addr_type in ("Branch", None)
    ]
    orders = [
        make_reference("1", "Order Number", ""),
        make_reference("2", "Order Number", None),
    ]
    tables = make_tables(
        spark,
        loads=[*loads, load("left out", last_updated="2026-01-01")],
        load_addresses=addresses,
        load_references=orders,
    )
    assert bag(reports.lane_type_loads(spark, tables)) == bag(
        [("DC-Branch", None, None, "desk", 1), (None, None, None, "desk", 2)]
    )
    assert bag(reports.master_freshness(spark, tables)) == bag(
        [(at("2025-04-01"), 6, 4)]
    )


def test_truckload_site_without_plant_or_market_gets_defaults(spark):
    quoted_carrier = {"carrier_type": "Quoted", "carrier_mode": "Truckload"}
    tables = make_tables(
        spark,
        loads=[
            load("1", carriers=[quoted_carrier]),
            load("2", carriers=[carrier(carrier_mode="truckload")]),
        ],
        load_addresses=[
            address(load_id, "shipper", site_name=name)
            for load_id in "12"
            for name in [*"AAa", None]
        ],
        facilities=[
            {"site_name": "A", "dc_name": "A-Town", "plant_id": "A1"},
            {"market": "North"},
        ],
    )
    assert bag(
        shipments.truckload_plants(spark, tables).drop("side", "postal_code")
    ) == bag(
        [
            ("1", "A", "A-Town", "No Mrkt", "A1", "-", "-"),
            ("1", "a", "No DC", "No Mrkt", "-", "-", "-"),
            ("1", None, "No DC", "No Mrkt", "-", "-", "-"),
        ]
    )


def test_fanout_audit_counts_only_address_pairs_in_master(spark, tables):
    expected = {
        "master_bol_id": "2",
        "master_rows": 4,
        "overstated_amount": 300.0,
        "shipment_rows": 2,
        "shipper_rows": 2,
        "consignee_rows": 0,
        "pickup_reason_rows": 2,
        "origin_plant_rows": 0,
    }
    assert (
        expected.items()
        <= collect_single_row(master_fanout_audit(spark, tables)).items()
    )


def test_load_facts_have_one_row_per_load(spark, tables):
    facts_df = shipments.load_facts(spark, tables)
    actual = bag(
        facts_df,
        "master_bol_id",
        "origin_state",
        "is_spot",
        "cost_per_pound",
        "pounds_per_mile",
    )
    assert actual == bag(
        [
            ("1", "AA", True, 0.25, 8.0),
            ("2", "", False, None, None),
            ("3", None, False, None, None),
        ]
    )


def test_schema_error_lists_all_missing_columns(spark, tables):
    invalid_tables = tables.replace(
        facilities=tables.facilities.drop("market", "zip_5"),
        loads=tables.loads.selectExpr(
            "* EXCEPT (packages)", "array(named_struct('width_in', '1')) AS packages"
        ),
    )
    with pytest.raises(
        SchemaError,
        match=r"loads lacks .*packages\.height_in; facilities lacks .*zip_5, market",
    ):
        shipments.shipment_master(spark, invalid_tables)


def test_reports_count_master_rows(spark, tables):
    assert bag(reports.top_lanes(spark, tables, count=1)) == bag(
        [(None, None, 4, None, 100.0, None)]
    )
    assert bag(reports.monthly_spend(spark, tables)) == bag(
        [(date(2025, 1, 1), 5, 500.0, 100.0, 400.0)]
    )
    assert bag(reports.origin_monthly_shipments(spark, tables)) == bag(
        [("2025/03", "Alpha", 1)]
    )
    assert bag(reports.linehaul_yearly_shipments(spark, tables)) == bag(
        [(2025, "", None, 4)]
    )
    assert bag(reports.spot_usage(spark, tables)) == bag(
        [(2025, 2, 1, 1, 100.0, "$100", "$100", "$100", "$100", "$0")]
    )


@pytest.mark.parametrize(
    "search, settings, expected",
    [
        (reports.bol_number_search, {"pattern": "IB7", "wildcards": ["L%8"]}, "2222"),
        (reports.reference_search, {"fragment": "A, B,"}, "2222"),
        (reports.dc_pair_extract, {"prefix": "qv11--"}, "1"),
        (reports.dc_pair_extract, {"prefix": "qv11-9"}, ""),
        (reports.direction_extract, {"directions": ["IB"]}, "1"),
        (reports.origin_search, {"fragment": "LPH"}, "12222"),
    ],
)
def test_searches_return_matching_loads(spark, tables, search, settings, expected):
    assert sorted(
        row["master_bol_id"] for row in collect_dicts(search(spark, tables, **settings))
    ) == list(expected)


def test_package_summary_excludes_only_placeholder_packages(spark):
    box = {"actual_weight": "0.0", "width_in": "2", "length_in": "3", "height_in": "4"}
    packages = [
        box,
        {"actual_weight": "heavy", "width_in": "4"},
        {"actual_weight": "0", "width_in": "9"},
        {},
        None,
    ]
    tables = make_tables(
        spark,
        loads=[
            load("1", packages=packages),
            load("2", packages=packages[2:]),
            load("3"),
        ],
    )
    assert bag(shipments.package_summary(spark, tables)) == bag(
        [("1", 2, 0.0, None, 3.0, 3.0, 4.0, 24.0)]
    )


def test_latest_activity_breaks_timestamp_ties_by_position(spark):
    dates = ["2025-01-02T00:00:00", "2025-01-02", "2025-01-01 23:00:00", "2025-99-99"]
    activities = [
        {"activity_type": str(position), "create_date": day}
        for position, day in enumerate(dates)
    ]
    tables = make_tables(
        spark,
        loads=[load("1", activities=[*activities, None]), load("2", activities=[None])],
    )
    assert bag(shipments.latest_activity(spark, tables)) == bag(
        [("1", "1", None, at("2025-01-02"), None)]
    )


def test_milestones(spark):
    events = [
        *(
            make_event("1", code, f"2025-03-0{day}")
            for code in ("AF", "X3")
            for day in (1, 2)
        ),
        make_event("1", "X1", "2025-03-04"),
        make_event("1", "CD", "2025-03-03"),
        make_event("pings only", "X6", "2025-03-01"),
        make_event("estimate only", "AG", "2025-03-01"),
        make_event("unknown", "AF", "2025-03-01"),
    ]
    tables = make_tables(
        spark,
        status_events=events,
        loads=[*map(load, ("1", "pings only", "estimate only"))],
    )
    actual = bag(
        shipments.shipment_milestones(spark, tables),
        "master_bol_id",
        "pickup_arrived",
        "transit_hrs",
    )
    assert actual == bag([("1", at("2025-03-01"), 24.0), ("estimate only", None, None)])


def test_charge_line_can_contribute_to_multiple_totals(spark):
    charges = [
        make_charge(
            "1",
            "I1",
            None,
            "5",
            charge_type="ACCESSORIAL",
            charge_description="Linehaul fuel",
        ),
        make_charge(
            "1", "I1", None, "-2", charge_type="DISCOUNT", charge_description="YARD"
        ),
        make_charge("1", "I1", None, "9", charge_type="DEFICIT", total_amount=None),
        make_charge("2", "I2", None, "N/A", charge_type="FUEL"),
    ]
    columns = (
        "line_haul_charges",
        "fuel_charges",
        "accessorial_charges",
        "discount",
        "deficit",
        "yard_pull_charge",
    )
    actual = bag(
        shipments.invoice_charges(spark, make_tables(spark, price_charges=charges)),
        *columns,
    )
    assert actual == bag(
        [(5.0, 5.0, 5.0, -2.0, 0.0, True), (0.0, None, 0.0, 0.0, 0.0, None)]
    )


@pytest.mark.parametrize("undated_first, expected", [(False, "B"), (True, "quote")])
def test_latest_invoice_respects_null_date_ordering(spark, undated_first, expected):
    dates = {
        "A": "2025-02-01T09:00:00",
        "B": "2025-02-01",
        "C": "2025-01-31",
        "quote": None,
    }
    tables = make_tables(
        spark,
        price_charges=[
            make_charge("1", invoice, day) for invoice, day in dates.items()
        ],
    )
    assert (
        collect_single_row(
            shipments.latest_invoice(spark, tables, undated_first=undated_first)
        )["invoice_number"]
        == expected
    )


def test_purchase_order_lists(spark):
    raw_values = ["2 / 1|Overflow", "1", "1", "", " / ", None]
    rows = [
        make_reference("1", "PO Number", text, level)
        for text in raw_values
        for level in ("load", "shipment")
    ]
    tables = make_tables(
        spark,
        load_references=[*rows, make_reference("2", "PO Number", ",", "shipment")],
    )
    pivot_df = shipments.reference_pivot(spark, tables)
    assert bag(pivot_df, "po_number", "overflow") == bag(
        [(", ,, 1, 1, 2,1,Overflow", "true")]
    )
    exploded_df = shipments.po_explode(spark, tables)
    assert bag(exploded_df) == bag(
        [("1", "1", 3, False), ("1", "2", 1, False), ("1", "Overflow", 1, True)]
    )
