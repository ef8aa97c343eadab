"""Test the lane costing queries against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from laneledger.operators import mix, waterfall
from laneledger.operators.calendar import YearPair
from laneledger.plans.costing import queries as costing
from tests.builders import (
    bag,
    bill,
    goods,
    make_tables,
    collect_single_row,
    plants,
    collect_dicts,
)

HDS = "HDS TRANSFER"
YARD = "Yard/ Shuttle Moves"
RETURN = "Return Trailer"
SHUTTLE = {"gl_account_match": "Shuttle"}


def make_lane_tables(spark, bills=(), volumes=(), rollouts=()):
    return make_tables(
        spark,
        facilities=plants("A", "B", "C"),
        freight_bills=bills,
        lane_volumes=volumes,
        lane_rollouts=rollouts,
    )


def make_rollout(lane: str, go_live: str | None) -> dict:
    return dict(
        zip(("ship_dc", "dest_dc"), lane.split("-")), coload_act_go_live_dt=go_live
    )


def apply_rules_to_cases(query, spark, cases) -> list[tuple]:
    """Run the query on one bill per test case and return the rule outputs in case order."""
    defaults = {
        "scac": "AAAA",
        "gl_account_match": "Transfer",
        "invoice_match": "No Match",
    }
    bills = [
        bill("B", index, year=int(feed[-4:]), feed=feed) | defaults | overrides
        for index, (feed, overrides, _) in enumerate(cases)
    ]
    rows = collect_dicts(
        query(spark, make_lane_tables(spark, bills)).orderBy("settlement_total")
    )
    return [tuple(row.values())[5:] for row in rows]


def test_stock_transfer_rules(spark):
    cases = [
        ("sto_invoice_2025", {}, (HDS, 1, 0, 0, 0)),
        ("sto_invoice_2025", {"bu": "HDP"}, ("HDP TRANSFER", 0, 1, 0, 0)),
        ("sto_invoice_2025", {"po_number": None}, (None, 0, 0, 0, 0)),
        ("sto_invoice_2025", {"scac": None}, (HDS, 0, 0, 0, 0)),
        ("sto_invoice_2025", {"pro_number": "1BD"}, (HDS, 1, 0, 0, 0)),
        (
            "sto_invoice_2025",
            {"po_number": "rtn YARD", "scac": "XBD"},
            (YARD, 0, 0, 1, 1),
        ),
        (
            "sto_invoice_2024",
            {"po_number": "RTN", "pro_number": "1bd"},
            (RETURN, 0, 0, 0, 0),
        ),
        ("sto_invoice_2024", {"po_number": "shuttle", **SHUTTLE}, (None, 0, 0, 0, 0)),
        ("sto_edi_2025", {"po_number": "RTN"}, (HDS, 1, 0, 0, 0)),
        ("sto_edi_2025", {"carrier_mode": "Small Package"}, (None, 0, 0, 0, 0)),
        ("sto_edi_2025", {"scac": "CCGY", **SHUTTLE}, (YARD, 0, 0, 1, 0)),
        ("sto_edi_2024", {"scac": "NRLG", **SHUTTLE}, (None, 0, 0, 0, 0)),
        ("sto_accrual_2025", {"po_number": "shuttle", "scac": "BD"}, (HDS, 1, 0, 0, 0)),
        ("sto_accrual_2025", {"po_number": "RTN yard"}, (None, 0, 0, 0, 0)),
        ("sto_accrual_2025", {"invoice_match": "Match"}, (None, 0, 0, 0, 0)),
    ]
    assert apply_rules_to_cases(costing.sto_expense_rules, spark, cases) == [
        expected for *_, expected in cases
    ]


def test_linehaul_rules(spark):
    cases = [
        ("lh_invoice_2025", {}, ("Contract", 1, 0, 0, 1)),
        ("lh_invoice_2025", {"po_number": "overflow rtn"}, ("Overflow", 0, 1, 1, 1)),
        (
            "lh_invoice_2025",
            {"po_number": "overflow rtn", "ship_year": 2024},
            (None, 0, 0, 1, 1),
        ),
        ("lh_invoice_2025", {"ship_year": None}, (None, 1, 0, 0, 1)),
        ("lh_invoice_2025", {"pro_number": "1BD"}, ("Contract", 0, 0, 0, 1)),
        ("lh_invoice_2025", {"bol": "B cancelled"}, (None, 0, 0, 0, 0)),
        ("lh_invoice_2025", {"bol": "B canceled"}, ("Contract", 1, 0, 0, 1)),
        ("lh_invoice_2025", {"po_number": None}, (None, 0, 0, 0, 0)),
        ("lh_invoice_2024", {"po_number": "RTN"}, ("Return", 0, 0, 0, 1)),
        ("lh_invoice_2024", {"ship_year": 2025}, (None, 0, 0, 0, 1)),
        (
            "lh_accrual_2025",
            {"pro_number": None, "ship_year": 2024},
            ("Contract", 1, 0, 0, 1),
        ),
        ("lh_accrual_2025", {"invoice_match": None}, (None, 0, 0, 0, 0)),
    ]
    assert apply_rules_to_cases(costing.linehaul_expense_rules, spark, cases) == [
        expected for *_, expected in cases
    ]


def test_destination_uses_linehaul_id_only_for_linehaul_expenses(spark):
    origin, destination = plants("A", "B")
    facilities = [
        origin,
        destination | {"sto_transactional_id": "S", "lh_transactional_id": "L"},
    ]
    bills = [bill("expense", 1), bill("Cancelled", 1), bill("no plant", 1, "A-X")]
    result_df = costing.linehaul_activity(
        spark, make_tables(spark, facilities=facilities, freight_bills=bills)
    )
    assert bag(result_df, "bol", "ship_lane") == bag(
        [("expense", "A-L"), ("Cancelled", "A-S"), ("no plant", None)]
    )


def test_transfers_merge_across_invoices_but_not_across_feeds(spark, tmp_path):
    transfer = bill("B", 5, feed="sto_invoice_2025", gl_account_match="Transfer")
    bills = [
        transfer,
        transfer | {"invoice_number": "another"},
        transfer | {"feed": "sto_edi_2025"},
        transfer | {"ship_year": 2024},
    ]
    for _ in range(2):
        result_df = costing.sto_activity(
            spark, make_lane_tables(spark, bills), tmp_path
        )
    assert bag(result_df, "feed") == bag([("sto_invoice_2025",), ("sto_edi_2025",)])


def test_weekly_costs_count_distinct_moves_and_include_cancellations_only_in_spend(
    spark,
):
    bills = [
        bill("1", 100),
        bill("1", 100),
        bill("1", 20),
        bill("2 cancel", 3),
        bill("3", 7, week=54),
    ]
    bills.append(bill(None, 4, feed="sto_invoice_2025", gl_account_match="Transfer"))
    result_df = costing.weekly_lane_costs(spark, make_lane_tables(spark, bills))
    assert bag(result_df, "year_week", "total_trailers", "total_spend") == bag(
        [(202501, 2, 127), (None, 1, 7)]
    )


def test_interfacility_weekly_fans_out_per_distinct_rollout(spark):
    rollouts = [
        make_rollout("A-B", "2026-02-01"),
        make_rollout("A-B", "2026-02-01"),
        make_rollout("A-B", "2026-02-02"),
    ]
    volumes = [
        goods("10.00005"),
        goods(99, fiscal_half=2),
        goods(99, week=2),
        goods(99, mode_group="STO"),
    ]
    tables = make_lane_tables(
        spark, [bill("1", 100), bill("2", 50, "B-A")], volumes, rollouts
    )
    result_df = costing.interfacility_weekly(spark, tables).selectExpr(
        "ship_lane", "string(total_cogs)", "go_live_flag"
    )
    assert bag(result_df) == bag(
        [("A-B", "10.0001", True), ("A-B", "10.0001", False), ("B-A", "0.0000", False)]
    )


def test_cost_and_volume_statuses(spark):
    bills = [bill("1", 1), bill("2", 2, "B-A", ship_period="MAR"), bill("3", 3, "A-X")]
    result_df = costing.cost_volume_match(spark, make_lane_tables(spark, bills))
    assert bag(
        result_df, "ship_lane", "fiscal_period", "data_status", "cost", "trailers"
    ) == bag(
        [
            ("A-B", 1, "Complete Data", 1, 1),
            ("B-A", 1, "Volume Only", 0, 1),
            ("B-A", 2, "Cost Only", 2, 1),
            (None, 1, "Cost Only", 3, 2),
        ]
    )


def test_null_lanes_do_not_join_across_years(spark):
    bills = [bill("1", 1, "A-X", 2024), bill("2", 2, "A-X"), bill("3", 3, year=2024)]
    result_df = costing.lane_year_compare(spark, make_lane_tables(spark, bills))
    assert bag(result_df, "lane", "cost_2024", "cost_2025", "data_completeness") == bag(
        [
            (None, 1, 0, "2025 Only"),
            (None, 0, 2, "2025 Only"),
            ("A-B", 3, 0, "2024 Only"),
        ]
    )


@pytest.fixture
def growing_lane(spark):
    bills = [bill("1", 2000, year=2024), bill("2", 1500), bill("3", 1500)]
    return make_lane_tables(
        spark,
        bills,
        [goods(50_000, year=2024), goods(100_000)],
        [make_rollout("A-B", "2025-01-01")],
    )


def test_lane_cost_waterfall(spark, growing_lane):
    row = collect_single_row(costing.lane_cost_waterfall(spark, growing_lane))
    expected_effects = {
        "total_cost_diff": 1000,
        "cogs_volume_effect": 2000,
        "fcogs_leverage": -1000,
        "cost_per_trailer_rate_impact": -1000,
        "mvl_util_impact": 0,
        "waterfall_check": 1000,
        "waterfall_residual": 0,
    }
    assert {name: row[name] for name in expected_effects} == approx(expected_effects)
    label_columns = (
        "volume_confidence",
        "cost_trend",
        "efficiency_trend",
        "sto_cost_pct_change",
    )
    assert [row[name] for name in label_columns] == [
        "High",
        "Cost Increase",
        "Improved Efficiency",
        None,
    ]
    assert collect_single_row(spark.table("lane_cost_waterfall")) == row


def test_years_and_thresholds_are_configurable(spark, growing_lane):
    reversed_years = YearPair(2025, 2024)
    thresholds = waterfall.ConfidenceThresholds(60_000, 70_000, rate_cap=0.01)
    pivoted_df = waterfall.pivot_years(
        costing.cost_volume_match(spark, growing_lane), reversed_years
    )
    row = collect_single_row(
        waterfall.lane_cost_waterfall(pivoted_df, reversed_years, thresholds)
    )
    assert (
        row["total_cost_diff"],
        row["volume_confidence"],
        row["cogs_volume_effect"],
    ) == (-1000, "Low", -500)
    mix_df = mix.lane_mix(
        costing.interfacility_weekly(spark, growing_lane), reversed_years
    )
    assert (
        collect_single_row(mix.lane_mix_waterfall(mix_df, reversed_years, thresholds))[
            "cogs_volume_effect"
        ]
        == -2500
    )


def test_uncapped_waterfall_has_zero_residual(spark):
    tables = make_lane_tables(
        spark,
        [bill("1", 90, year=2024), bill("2", 160)],
        [goods(100, year=2024), goods(200)],
    )
    pivoted_df = waterfall.pivot_years(costing.cost_volume_match(spark, tables))
    effect_columns = ("cogs_volume_effect", "fcogs_leverage", "waterfall_residual")
    for thresholds, expected in [
        (waterfall.ConfidenceThresholds(), [50, 0, 20]),
        (waterfall.UNCAPPED_THRESHOLDS, [90, -20, 0]),
    ]:
        row = collect_single_row(
            waterfall.lane_cost_waterfall(pivoted_df, confidence=thresholds)
        )
        assert [row[name] for name in effect_columns] == approx(expected)
    uncapped_row = collect_single_row(
        costing.lane_cost_waterfall(spark, tables, rate_cap=math.inf)
    )
    assert [uncapped_row[name] for name in effect_columns] == approx([90, -20, 0])


def test_period_costs_split_by_truckload_and_ltl(spark):
    amount_by_mode = {
        "Truckload": 1,
        "Intermodal": 2,
        "LTL": 4,
        "truckload": 8,
        None: 16,
    }
    transfer = {"feed": "sto_invoice_2025", "gl_account_match": "Transfer"}
    bills = [
        bill("1", amount, carrier_mode=mode) for mode, amount in amount_by_mode.items()
    ]
    bills += [
        bill("2", None),
        bill("3", 100, **transfer),
        bill("4", 200, carrier_mode="LTL", **transfer),
    ]
    assert bag(costing.lane_period_costs(spark, make_lane_tables(spark, bills))) == bag(
        [(2025, "FEB", "A-B", 1, 331, 31, 300, 3, 100, 103, 28, 8)]
    )


def test_confidence_thresholds_and_presentation_order(spark):
    cogs_by_lane = {
        "A-B": "9999.9999",
        "A-C": 10_000,
        "B-A": "49999.9999",
        "B-C": 50_000,
    }
    bills = [
        bill(lane, 9000 + index * (year - 2024), lane, year)
        for index, lane in enumerate(cogs_by_lane)
        for year in (2024, 2025)
    ]
    volumes = [
        goods(cogs, lane, year)
        for lane, cogs in cogs_by_lane.items()
        for year in (2024, 2025)
    ]
    tables = make_lane_tables(spark, bills, volumes)
    expected = [("B-A", "Medium"), ("A-C", "Medium"), ("A-B", "Low"), ("B-C", "High")]
    rows = collect_dicts(
        waterfall.sort_for_presentation(costing.lane_cost_waterfall(spark, tables))
    )
    assert [(row["lane"], row["volume_confidence"]) for row in rows] == expected
    assert bag(costing.top_cost_moves(spark, tables, count=2), "place", "lane") == bag(
        [(1, "B-A"), (2, "A-C")]
    )


def test_equal_rates_report_no_change_despite_floating_point_error(spark):
    assert 0.1 / 0.3 != 0.3 / 0.9
    tables = make_lane_tables(
        spark,
        [bill("1", 0.1, year=2024), bill("2", 0.3)],
        [goods(0.3, year=2024), goods(0.9)],
    )
    assert (
        collect_single_row(costing.lane_cost_waterfall(spark, tables))[
            "efficiency_trend"
        ]
        == "No Change in Efficiency"
    )


def test_lane_mix_waterfall_and_golive_summary(spark):
    bills = [
        bill("1", 600, year=2024),
        bill("2", "1.005"),
        bill("3", 900, "B-A", 2024),
        bill("4", 100, "B-A"),
    ]
    bills += [bill("one year only", 5, "A-C"), bill("second quarter", 5, week=14)]
    volumes = [
        goods(30_000, year=2024),
        goods(15_000),
        goods(1000, "B-A", 2024),
        goods(5000, "B-A"),
    ]
    tables = make_lane_tables(
        spark, bills, volumes, [make_rollout("A-B", "2025-01-01")]
    )
    columns = (
        "lane",
        "lane_mix_pct_2025",
        "cogs_volume_effect",
        "freight_rate_effect",
        "cost_per_trailer_2025",
    )
    assert bag(costing.lane_mix_waterfall(spark, tables), *columns) == bag(
        [("A-B", 0.75, -300.0, -299.0, 1.01), ("B-A", 0.25, 1600.0, -2400.0, 100.0)]
    )
    summary = collect_single_row(costing.golive_period_summary(spark, tables))
    assert (summary["golive_cost_change"], summary["nongolive_freight_pct_2024"]) == (
        -598.995,
        0.9,
    )
    assert summary["nongolive_lane_mix_effect"] == approx(1 / 31 * 20_000 * 0.02 - 900)


def test_waterfalls_preserve_precision_at_max_amounts(spark):
    amount = 10**13
    bills = [bill(lane, 2 * amount, lane, 2024) for lane in ("A-B", "B-A")] + [
        bill("3", amount),
        bill("4", amount, "B-A"),
    ]
    volumes = [
        goods(amount // 20, lane, year)
        for lane in ("A-B", "B-A")
        for year in (2024, 2025, 2025)
    ] * 80
    tables = make_lane_tables(spark, bills, volumes)
    for query in (costing.lane_cost_waterfall, costing.lane_mix_waterfall):
        actual = bag(query(spark, tables), "cogs_volume_effect", "efficiency_trend")
        assert actual == bag([(2 * amount, "Improved Efficiency")] * 2)
    assert (
        collect_single_row(costing.golive_period_summary(spark, tables))[
            "nongolive_cogs_2025"
        ]
        == 16 * amount
    )


def test_waterfall_invariants(spark, small_dir):
    waterfall_df = costing.lane_cost_waterfall(spark, small_dir).where(
        "volume_confidence != 'Low'"
    )
    assert {row["waterfall_residual"] for row in collect_dicts(waterfall_df)} == {0}
    mix_df = (
        costing.lane_mix(spark, small_dir)
        .groupBy("fiscal_period")
        .sum("lane_mix_pct_2024", "lane_mix_pct_2025")
    )
    assert [row[1:] for row in mix_df.collect()] == [approx((1, 1))] * 3


def test_aligned_periods_exclude_extra_fiscal_week(spark, tmp_path):
    bills = [
        bill("1", 1, year=2024),
        bill("2", 20, year=2024, week=5),
        bill("3", 300, week=4),
    ]
    tables = make_lane_tables(spark, bills)
    assert bag(costing.aligned_period_spend(spark, tables)) == bag(
        [("A-B", "P1", 1, 1, 20, 300, 280)]
    )

    alignment_path = tmp_path / "alignment.csv"
    alignment_path.write_bytes(
        "\ufeffLINK,PRD\r\n2024-1,P7\r\n2024-1,P7\r\n2024-5,N\r\n,\r\n".encode()
    )
    result_df = costing.aligned_period_spend(
        spark, tables, alignment_csv=alignment_path
    )
    assert bag(result_df) == bag([("A-B", "P7", 1, 0, 1, 0, -1)])


def test_golive_before_after_excludes_go_live_week(spark):
    bills = [bill(str(week), week, week=week) for week in (6, 7, 19, 20, 21, 33, 34)]
    rollouts = [
        make_rollout("A-B", "2025-06-18"),
        make_rollout("A-B", "2025-09-01"),
        make_rollout("B-C", "2025-01-01"),
    ]
    result_df = costing.golive_before_after(
        spark, make_lane_tables(spark, bills, rollouts=rollouts)
    )
    assert bag(
        result_df,
        "ship_lane",
        "go_live_date",
        "spend_before",
        "spend_after",
        "cost_per_trailer_after",
    ) == bag(
        [
            ("A-B", date(2025, 6, 18), 7 + 19, 21 + 33, 27.0),
            ("B-C", date(2025, 1, 1), 0, 0, None),
        ]
    )


def test_spike_requires_four_baseline_weeks_and_cost_above_threshold(spark):
    baseline = [
        bill(f"{lane}{week}", 100, lane, 2024, week)
        for lane in ("A-B", "B-A")
        for week in (41, 50, 52, 53)
    ]
    bills = [
        *baseline,
        bill("1", 150),
        bill("2", "150.0001", "B-A"),
        bill("3", 999, week=12),
    ]
    result_df = costing.lane_cost_spikes(spark, make_lane_tables(spark, bills)).where(
        "year_week > 202500"
    )
    assert bag(
        result_df, "ship_lane", "year_week", "baseline_weeks", "is_spike"
    ) == bag(
        [("A-B", 202501, 4, False), ("B-A", 202501, 4, True), ("A-B", 202512, 3, False)]
    )


def test_backhaul_balance(spark):
    bills = [
        bill("1", 1, "B-A"),
        bill("1", 2, "B-A"),
        bill("2", 1, "B-A"),
        bill("3", 1),
        bill("4", 1, "A-A"),
    ]
    assert bag(
        costing.lane_backhaul_balance(spark, make_lane_tables(spark, bills))
    ) == bag([(2025, "A", "B", 1, 2, 1, 0.5)])
