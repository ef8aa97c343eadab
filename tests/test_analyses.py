"""Tests for analysis and audit queries, using small inputs whose results can be verified by hand."""

from datetime import date
from decimal import Decimal

from laneledger.plans.analyses import queries as analyses
from laneledger.plans.audits import queries as audits
from tests.builders import (
    address,
    at,
    bag,
    bill,
    carrier,
    make_event,
    goods,
    load,
    make_tables,
    plants,
    make_reference,
)


def test_arrival_exactly_at_appointment_is_on_time(spark):
    arrivals = {"1": "2025-03-01T10:00", "2": "2025-03-01T11:30", "3": None}
    events = [make_event(load_id, "AB", "2025-03-01T10:00") for load_id in arrivals]
    events += [make_event(load_id, "X1", time) for load_id, time in arrivals.items()]
    tables = make_tables(spark, loads=[*map(load, "1234")], status_events=events)
    assert bag(analyses.carrier_on_time(spark, tables)) == bag(
        [(None, None, None, 4, 0, 0, 2, 1, 0.5, 1.5)]
    )


def test_tied_late_reasons_have_same_rank(spark):
    load_reasons = [
        ("1", "WX"),
        ("1", "WX"),
        ("2", "WX"),
        ("1", "NS"),
        ("2", "AI"),
        ("2", None),
        ("unknown", "AI"),
    ]
    events = [
        make_event(load_id, "AF", None, status_reason_code=code)
        for load_id, code in load_reasons
    ]
    ranked_df = analyses.late_reason_ranking(
        spark, make_tables(spark, loads=[*map(load, "12")], status_events=events)
    )
    assert bag(ranked_df.drop("scac", "stage")) == bag(
        [("WX", 2, 0.5, 1), ("NS", 1, 0.25, 2), ("AI", 1, 0.25, 2)]
    )


def test_tracking_gap_requires_over_four_hours_between_distinct_pings(spark):
    times = ["03:00", "03:00", "07:00", "11:00:00.000001", "11:30", "23:30"]
    events = [
        make_event(load_id, "X6", f"2025-03-01T{time}")
        for time in reversed(times)
        for load_id in ("1", "unknown")
    ]
    gaps_df = analyses.tracking_gaps(
        spark, make_tables(spark, loads=[load("1")], status_events=events)
    )
    assert bag(gaps_df, "gap_no", "gap_start", "pings_before") == bag(
        [(1, at("2025-03-01T07:00"), 2), (2, at("2025-03-01T11:30"), 4)]
    )


def test_loads_in_transit_are_clipped_to_calendar_range(spark):
    trips = {
        "since long ago": ("1900-01-01", "2024-01-30T01:00"),
        "same day": ("2024-01-30T08:00", "2024-01-30T09:00"),
        "for ever": ("2026-02-01T23:00", "9000-01-01"),
        "backwards": ("2025-01-01T09:00", "2025-01-01T08:00"),
    }
    events = [
        make_event(load_id, *milestone)
        for load_id, times in trips.items()
        for milestone in zip(("AF", "CD"), times)
    ]
    daily_df = analyses.loads_in_transit_daily(
        spark, make_tables(spark, loads=[*map(load, trips)], status_events=events)
    )
    assert bag(daily_df.drop("carrier_mode")) == bag(
        [
            (date(2024, 1, 29), 1, 0, 0),
            (date(2024, 1, 30), 2, 1, 2),
            (date(2026, 2, 1), 1, 1, 0),
        ]
    )


def make_same_lane_load_tables(spark, mode: str, weights: list[str], **extra_tables):
    load_ids = [str(i) for i in range(len(weights))]
    load_fields = {
        "drop_earliest": "2025-03-01",
        "carriers": [carrier(carrier_mode=mode, distance="100")],
    }
    return make_tables(
        spark,
        loads=[
            load(load_id, shipments=[{"actual_weight": weight_lb}], **load_fields)
            for load_id, weight_lb in zip(load_ids, weights)
        ],
        load_addresses=[
            address(load_id, side, location_code=side, state_province="AA")
            for load_id in load_ids
            for side in ("shipper", "consignee")
        ],
        status_events=[
            make_event(load_id, "AF", "2025-03-01T23:59") for load_id in load_ids
        ],
        price_charges=[
            {"master_bol_id": load_id, "total_amount": f"{int(load_id) + 1}00"}
            for load_id in load_ids
        ],
        **extra_tables,
    )


def test_loads_at_exact_capacity_need_one_trailer(spark):
    tables = make_same_lane_load_tables(spark, "LTL", ["1000.1"] * 10 + ["33999"])
    assert bag(
        analyses.coload_candidates(spark, tables), "load_count", "trailers_needed"
    ) == bag([(11, 1)])
    assert analyses.coload_candidates(spark, tables, capacity_lb=4000).isEmpty()


def test_spot_premium_and_regional_totals(spark):
    spot_references = [make_reference("2", "Spot Quote Carrier", "t")]
    tables = make_same_lane_load_tables(
        spark, "Truckload", ["1"] * 3, load_references=spot_references
    )
    assert bag(analyses.spot_premium(spark, tables)) == bag(
        [("AA", "AA", 2025, 1, 2, 3.0, 1.5, 2.0)]
    )
    assert bag(
        analyses.regional_spend_rollup(spark, tables),
        "grain",
        "rp_div",
        "rp_region",
        "total_spend",
    ) == bag(
        [
            ("region", "No Division", "No Region", 600),
            ("division", "No Division", None, 600),
            ("company", None, None, 600),
        ]
    )


def test_date_compliance(spark):
    date_columns = (
        "created_date_timestamp",
        "pickup_earliest",
        "pickup_latest",
        "drop_earliest",
        "drop_latest",
    )
    valid_dates = dict.fromkeys(date_columns, "2025-03-01")
    loads = [
        load("clean", **valid_dates),
        load(
            "early",
            **valid_dates | {"drop_latest": "2025-02-01"},
            master_bol_status="Delivered",
        ),
        load(
            "garbled",
            **valid_dates | {"pickup_latest": "TBD", "drop_earliest": "1970-01-01"},
        ),
    ]
    assert bag(
        audits.date_compliance(spark, make_tables(spark, loads=loads)).drop(
            "load_owner"
        )
    ) == bag(
        [
            *(
                ("early", rule)
                for rule in (
                    "drop_window_reversed",
                    "drop_before_pickup",
                    "delivery_unreported",
                )
            ),
            *(("garbled", rule) for rule in ("unreadable_time", "outside_calendar")),
        ]
    )


def test_location_compliance(spark):
    valid_location = {
        "state_province": "AA",
        "postal_code": "01000-1234",
        "lat_degrees": "0",
        "long_degrees": "180000000",
    }
    addresses = [
        *[address("1", "shipper", **valid_location)] * 2,
        address("2", "shipper", **valid_location),
        address("2", "shipper", **valid_location, city=""),
        address(
            "2",
            "consignee",
            state_province="aa",
            postal_code="1000",
            lat_degrees="0",
            long_degrees="0",
        ),
    ]
    regions = [{"state_code": "AA"}]
    tables = make_tables(
        spark, loads=[*map(load, "12")], load_addresses=addresses, state_regions=regions
    )
    assert bag(audits.location_compliance(spark, tables).drop("load_owner")) == bag(
        [
            ("1", "consignee", "missing"),
            ("2", "shipper", "ambiguous"),
            *(
                ("2", "consignee", rule)
                for rule in ("unknown_state", "bad_zip", "bad_position")
            ),
        ]
    )


def test_accruals_only_match_invoices_in_same_feed_family(spark):
    bills = [
        bill("1", 10),
        bill("1", 9, feed="lh_accrual_2025", invoice_match="No Match"),
        bill("1", 8, feed="sto_accrual_2025", invoice_match="No Match"),
        bill(None, 7, feed="lh_accrual_2025"),
        bill(None, 6),
    ]
    result_df = audits.accrual_invoice_match(
        spark, make_tables(spark, freight_bills=bills)
    )
    assert bag(result_df, "accrued", "billed", "finding") == bag(
        [(9, 10, "counted_twice"), (8, 0, "agrees"), (7, 0, "not_counted")]
    )


def test_duplicate_bills(spark):
    bills = [
        bill("1", 10, invoice_number="A"),
        bill("1", 10, year=2024, invoice_number="B"),
        bill("1", 10),
    ]
    bills += [bill("2", 5), bill("2", 5), bill("3", -5), bill("3", -5)]
    bills += [bill("4", 5), bill("4", 5, feed="lh_accrual_2025")]
    result_df = audits.duplicate_bills(spark, make_tables(spark, freight_bills=bills))
    assert bag(result_df, "bol", "feeds", "finding", "excess_amount") == bag(
        [("1", 2, "rebilled", 20), ("2", 1, "repeated", 5)]
    )


def test_settlement_reconciliation(spark):
    settlement_totals = {
        "agrees": "9.99995",
        "differs": "9",
        "no_amount": "N/A",
        "sheet_only": "1",
    }
    price_sheets = [
        dict(master_bol_id="1", invoice_number=name, settlement_total=total)
        for name, total in settlement_totals.items()
    ]
    bills = [
        bill("1", 10, invoice_number=name)
        for name in ("agrees", "agrees", "differs", "no_amount", "bill_only")
    ]
    result_df = audits.settlement_reconciliation(
        spark, make_tables(spark, price_charges=price_sheets, freight_bills=bills)
    )
    assert bag(result_df, "invoice_number", "finding") == bag(
        [(name, name) for name in [*settlement_totals, "bill_only"]]
    )


def test_spend_bridge_reports_dropped_and_duplicated_spend_per_stage(spark):
    bills = [bill("1", 1), bill("2", 20, bu="other"), bill("3", 300, "A-C")]
    bills += [bill("Cancelled", 4000), bill("5", 50_000, "A-X")]
    tables = make_tables(
        spark, freight_bills=bills, facilities=plants("A", "B", "C", "C")
    )
    assert bag(
        audits.spend_bridge(spark, tables), "stage", "row_count", "spend_change"
    ) == bag(
        [
            ("staged", 5, None),
            ("eligible", 4, -20),
            ("activity", 5, 300),
            ("classified", 4, -4000),
            ("on_lane", 3, -50_000),
        ]
    )


def test_site_suggestions(spark):
    # The misspelling is made up for the test.
    bills = [bill("1", 1, "North DC-Notrh DC"), bill("2", 1, "Far away-Notrh DC")]
    bills.append(bill("3", 1, "North DC-North DC", dest_zip=None))
    tables = make_tables(spark, freight_bills=bills, facilities=plants("North DC"))
    assert bag(audits.unmatched_site_suggestions(spark, tables)) == bag(
        [
            ("Notrh DC", "01000", 2, "North DC", 2, True),
            ("North DC", None, 1, "North DC", 0, False),
            ("Far away", "01000", 1, None, None, False),
        ]
    )


def test_invoice_total_audit_tolerates_differences_under_one_cent(spark):
    line_items = [("fine", "0.1"), ("fine", "0.209"), ("off", "0.29"), ("off", "N/A")]
    charges = [
        dict(master_bol_id=load_id, total_amount="0.3", charge_amount=amount)
        for load_id, amount in line_items
    ]
    result_df = audits.invoice_total_audit(
        spark, make_tables(spark, price_charges=charges)
    )
    assert bag(result_df, "master_bol_id", "unreadable_lines", "difference") == bag(
        [("off", 1, Decimal("0.01"))]
    )


def test_ambiguous_facility_excess_spend_matches_activity_join_fanout(spark):
    facilities = [
        *plants("A", "B", "B", "B", "C"),
        plants("C")[0] | {"sto_transactional_id": "S9"},
    ]
    transfer_fields = {"feed": "sto_invoice_2025", "gl_account_match": "Transfer"}
    bills = [
        bill("line haul", 10),
        bill("both ends", 5, "B-C"),
        bill("ineligible", 1000, bu="other"),
        bill("merged again", 100, **transfer_fields),
        *[bill("repeated transfer", 7, "A-C", **transfer_fields)] * 2,
    ]
    tables = make_tables(spark, facilities=facilities, freight_bills=bills)
    assert bag(audits.ambiguous_facilities(spark, tables).drop("zip_5")) == bag(
        [("B", 3, "repeated", 3, 2 * 10 + 2 * 5), ("C", 2, "rival", 2, 3 * 5 + 7)]
    )

    def compute_activity_spend(facility_rows):
        bridge_df = audits.spend_bridge(
            spark, make_tables(spark, facilities=facility_rows, freight_bills=bills)
        )
        return sum(row.spend for row in bridge_df.where("stage = 'activity'").collect())

    assert (
        compute_activity_spend(facilities)
        - compute_activity_spend(plants("A", "B", "C"))
        == 30 + 22
    )


def test_feed_inventory_reports_unknown_and_missing_feeds(spark):
    tables = make_tables(spark, freight_bills=[bill("1", 10), bill("2", 5, year=2026)])
    inventory = bag(audits.feed_inventory(spark, tables))
    assert {
        ("lh_invoice_2025", "costed", 1, 10),
        ("lh_invoice_2026", "unknown", 1, 5),
    } < set(inventory)
    assert [row[1:] for row in inventory].count(("missing", 0, 0)) == 7


def test_dwell_times(spark):
    stops = {
        "1": ("08:00", "10:00"),
        "2": ("08:00", "10:00:30"),
        "3": ("08:00", "08:00"),
        "4": ("08:00", "08:30"),
    }
    stops |= {"5": ("08:00", "07:59"), "6": (None, "09:00"), "7": ("08:00", "09:00")}
    events = [
        make_event(load_id, code, time and f"2025-03-01T{time}")
        for load_id, times in stops.items()
        for code, time in zip(("X3", "AF"), times)
    ]
    events += [
        make_event("1", "X1", "2025-03-02T08:00"),
        make_event("1", "CD", "2025-03-02T08:45"),
    ]
    addresses = [
        *(address(load_id, "shipper", location_code="A") for load_id in "123456"),
        address("7", "shipper"),
    ]
    addresses.append(address("1", "consignee", location_code="A"))
    tables = make_tables(
        spark, loads=[*map(load, stops)], status_events=events, load_addresses=addresses
    )
    assert bag(analyses.facility_dwell(spark, tables)) == bag(
        [
            ("A", "pickup", 4, (0 + 30 + 120 + 120.5) / 4, 75.0, 120.5, 1),
            ("A", "delivery", 1, 45.0, 45.0, 45.0, 0),
        ]
    )


def test_unbilled_balance_carries_forward_through_inactive_periods(spark):
    billing_by_load = {
        "1": ("2025-02-03", "2025-05-05", "100"),
        "2": ("2025-02-03", None, "7.00005"),
        "3": ("2025-03-03", "2025-02-03", "-20"),
    }
    tables = make_tables(
        spark,
        loads=[
            load(load_id, master_bol_status="Delivered", drop_earliest=billing[0])
            for load_id, billing in billing_by_load.items()
        ],
        price_charges=[
            {
                "master_bol_id": load_id,
                "invoice_date": invoice_date,
                "total_amount": amount,
            }
            for load_id, (_, invoice_date, amount) in billing_by_load.items()
        ],
        load_addresses=[address("3", "consignee", location_code="L")],
        facilities=[
            {"loc_code": "L", "cc_report": cost_center}
            for cost_center in ("C2", "C1", None)
        ],
    )
    total_accrued = Decimal("107.0001")
    unbilled = Decimal("7.0001")
    assert bag(analyses.freight_period_close(spark, tables).drop("gl_acc")) == bag(
        [
            (None, 202501, 0, total_accrued, 0, total_accrued),
            (None, 202502, total_accrued, 0, 0, total_accrued),
            (None, 202503, total_accrued, 0, 0, total_accrued),
            (None, 202504, total_accrued, 0, 100, unbilled),
            ("C1", 202501, 0, 0, -20, 20),
            ("C1", 202502, 20, -20, 0, 0),
            ("C1", 202503, 0, 0, 0, 0),
            ("C1", 202504, 0, 0, 0, 0),
        ]
    )


def test_mislabelled_periods(spark):
    bills = [
        bill("1", 1),
        bill("2", 2, ship_period="MAR"),
        bill("3", 3, ship_period="Feb"),
        bill("4", 4, week=54),
    ]
    result_df = audits.mislabelled_periods(
        spark, make_tables(spark, freight_bills=bills)
    )
    assert bag(result_df, "finding", "spend") == bag(
        [("other_period", 2), ("unknown_month", 3), ("unknown_week", 4)]
    )


def test_unbilled_goods_lookback_crosses_year_boundary(spark):
    volumes = [
        goods(1, year=2024, week=53),
        goods(2),
        goods(3, week=2),
        goods(4, fiscal_half=2),
    ]
    volumes.append(goods(5, origin_plant_id=None))
    bills = [bill("1", 1, year=2024, week=53)]
    tables = make_tables(
        spark, facilities=plants("A", "B"), freight_bills=bills, lane_volumes=volumes
    )
    assert bag(audits.unbilled_goods(spark, tables), "cogs", "finding") == bag(
        [
            (2, "billed_week_before"),
            (3, "no_bill"),
            (4, "off_calendar"),
            (5, "unknown_lane"),
        ]
    )
