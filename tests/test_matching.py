"""Test bill-to-load matching against a brute-force comparison of all pairs."""

import random

import pytest

from laneledger.operators.bill_matching import REFERENCE_TYPES, match_bills
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.tables import Tables
from tests.builders import bag, bill, load, make_tables, make_reference, write_tables
from tests.compare import assert_matches_sql


def run_bill_matching(tables, **options):
    return match_bills(
        tables.freight_bills,
        tables.loads,
        tables.load_references,
        tables.price_charges,
        **options,
    )


def test_matches_whole_digit_sequences_within_same_field(spark):
    tables = make_tables(
        spark,
        loads=[load("1", master_bol_status="Booked"), load("2")],
        load_references=[
            make_reference("1", "BOL", "LH123456"),
            make_reference("2", "PRO", "123456"),
            *(
                make_reference(load_id, "PO Number", "rtn 4500000001/7", "shipment")
                for load_id in ("1", "2", "unknown")
            ),
        ],
        freight_bills=[
            *[bill("123456-A", 5)] * 2,
            bill("0123456", None),
            bill("12345", 3, po_number=None),
        ],
    )
    assert bag(
        run_bill_matching(tables).drop(
            "feed", "pro_number", "po_number", "invoice_number"
        )
    ) == bag(
        [
            ("123456-A", 2, 10, 2, 1, "1", "Booked"),
            ("0123456", 1, 0, 1, 2, None, None),
            ("12345", 1, 3, 0, 0, None, None),
        ]
    )


@pytest.mark.parametrize("rare_loads", [0, 4])
def test_grouping_by_frequent_numbers_matches_brute_force(spark, tmp_path, rare_loads):
    rng = random.Random(4)

    def make_refs() -> str:
        return "/".join(
            str(100_000 + int(rng.paretovariate(0.4))) for _ in range(rng.randrange(4))
        )

    load_ids = list(map(str, range(80)))
    data_dir = write_tables(
        tmp_path,
        loads=list(map(load, load_ids[5:])),
        load_references=[
            make_reference(load_id, ref_type, make_refs())
            for load_id in load_ids
            for ref_type in REFERENCE_TYPES
        ],
        price_charges=[
            {"master_bol_id": load_id, "invoice_number": make_refs()}
            for load_id in load_ids
        ],
        freight_bills=[
            bill(
                make_refs(),
                1,
                pro_number=make_refs(),
                po_number=make_refs(),
                invoice_number=make_refs(),
            )
            for _ in range(400)
        ],
    )
    actual = run_bill_matching(
        Tables.in_folder(spark, data_dir), rare_loads=rare_loads
    ).toArrow()
    assert_matches_sql(actual, render_equivalent_sql("bill_load_match"), data_dir)
    assert set(actual["fields_agreeing"].to_pylist()) == {0, 1, 2, 3, 4}
