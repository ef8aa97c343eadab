"""Test incremental restatement of lane costing against a full recompute of the same rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.classic.dataframe import DataFrame

from laneledger.cli import main
from laneledger.loading import costing
from laneledger.loading.costing import (
    COST_WATERFALL,
    MIX_WATERFALL,
    WEEKLY,
    Batch,
    CostingLedger,
    update_costing,
)
from laneledger.operators import joins
from laneledger.plans.costing.queries import DEFAULT_AS_OF
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables
from tests.builders import (
    add_input_file,
    bag,
    bill,
    goods,
    make_tables,
    plants,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.test_plans import get_query_plan

PLANTS = plants("A", "B", "C")
TRANSFER = bill("t", 30, feed="sto_invoice_2025", gl_account_match="Transfer")
OTHER_LANE_BILLS = [bill("c", 70, "A-C", year) for year in (2024, 2025)]
BILLS = [
    *(
        bill("a", 100, year=year, week=week)
        for year in (2024, 2025)
        for week in (1, 6, 30)
    ),
    *OTHER_LANE_BILLS,
    TRANSFER,
    bill("nowhere", 5, "A-X"),
    bill("quiet", 9, "B-C", week=40),
]
GOODS = [
    goods(20_000, lane, year, week)
    for lane in ("A-B", "A-C")
    for year in (2024, 2025)
    for week in (1, 6)
]


@pytest.fixture
def ledger(spark, tmp_path):
    tables = make_tables(
        spark, freight_bills=BILLS, lane_volumes=GOODS, facilities=PLANTS
    )
    return CostingLedger.open(Store(spark, tmp_path / "out"), tables, DEFAULT_AS_OF)


def batch(spark, **changes) -> Batch:
    def make_df(field: str):
        table = "freight_bills" if "bills" in field else "lane_volumes"
        return getattr(make_tables(spark, **{table: changes[field]}), table)

    return Batch(**{field: make_df(field) for field in changes})


def assert_costing_matches_sql(store: Store, path, bills, volumes) -> None:
    data_dir = write_tables(
        path, freight_bills=bills, lane_volumes=volumes, facilities=PLANTS
    )
    for name in (WEEKLY, COST_WATERFALL, MIX_WATERFALL):
        assert_matches_sql(
            store.table(name).read(), render_equivalent_sql(name), data_dir
        )


def test_superseded_directories_contain_no_active_files(
    spark, ledger, tmp_path, capsys
):
    previous_dir = tmp_path / "out" / "_ledgers" / "0000000000"
    previous_dir.mkdir()
    ledger.restate("late", batch(spark, goods=[goods(5, week=30)]))
    ledger.ledger.table("weekly_goods").compact()
    main(["superseded", "--output", ledger.results.folder], spark)
    superseded = capsys.readouterr().out.split()
    current_dir = previous_dir.with_name("0000000001")
    old_versions = sorted(current_dir.glob("weekly_goods/000000000[12]-*"))
    assert superseded == [
        str(path)
        for path in (
            previous_dir,
            *old_versions,
            current_dir / "_batches/batch-late/weekly_goods",
        )
    ]
    tables = [
        store.table(name)
        for store in (ledger.results, ledger.ledger)
        for name in store.names()
    ]
    assert not any(
        path in file
        for table in tables
        for file in table.read().inputFiles()
        for path in superseded
    )


def test_row_is_retained_until_all_duplicates_are_withdrawn(
    spark, ledger, tmp_path, monkeypatch
):
    late_bills = [
        BILLS[3],
        TRANSFER,
        bill("cancelled", 8, week=2),
        bill("odd week", 4, "X-B", week=54),
    ]
    plans, original_write = [], DataFrame.write.fget
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
        )
        assert ledger.restate(
            "late", batch(spark, bills=late_bills, goods=[goods(0.00005, week=2)] * 2)
        )
    assert_costing_matches_sql(
        ledger.results,
        tmp_path / "first",
        BILLS + late_bills,
        [*GOODS, goods(0.0001, week=2)],
    )
    assert set(bag(ledger.results.table(COST_WATERFALL).pending_keys())) == {
        ("A-B",),
        (None,),
    }
    assert set(bag(ledger.results.table(MIX_WATERFALL).pending_keys())) == {(1,)}
    assert "PartitionFilters: [concat(ship_year=" in "".join(plans)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    withdrawn_bills = [*late_bills, *OTHER_LANE_BILLS]
    assert ledger.restate(
        "withdrawn",
        batch(spark, withdrawn_bills=withdrawn_bills, withdrawn_goods=GOODS[:1]),
    )
    assert not ledger.restate(
        "withdrawn", batch(spark, withdrawn_bills=withdrawn_bills)
    )
    assert_costing_matches_sql(
        ledger.results,
        tmp_path / "second",
        [row for row in BILLS if row not in OTHER_LANE_BILLS],
        GOODS[1:],
    )


def test_interrupted_batch_applies_once_and_invalid_batch_has_no_effect(
    spark, ledger, tmp_path, monkeypatch
):
    with pytest.raises(PySparkException, match="withdraws rows"):
        ledger.restate(
            "wrong",
            batch(spark, withdrawn_bills=[bill("never billed", 1)], goods=GOODS),
        )

    late_bills = [bill("late", 11)]
    original_swap = costing.swap_rows
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            costing,
            "swap_rows",
            lambda table, *args: (
                1 / 0 if "period_costs" in table.folder else original_swap(table, *args)
            ),
        )
        ledger.restate("late", batch(spark, bills=late_bills))
    new_goods_path = (
        write_tables(tmp_path / "more", lane_volumes=GOODS[:2])
        + "/lane_volumes.parquet"
    )
    main(
        [
            "restate-costing",
            "--output",
            ledger.results.folder,
            "--name",
            "2026/01",
            "--goods",
            new_goods_path,
        ],
        spark,
    )
    assert not ledger.restate("late", batch(spark, bills=late_bills))
    assert_costing_matches_sql(
        ledger.results, tmp_path / "all", BILLS + late_bills, GOODS + GOODS[:2]
    )


def test_new_files_apply_incrementally_after_failure_and_lookup_change_rebuilds(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        freight_bills=BILLS[:4],
        lane_volumes=GOODS[:4],
        facilities=PLANTS,
    )
    store = Store(spark, tmp_path / "out")

    def run_update() -> str:
        return update_costing(
            store, Tables.in_folder(spark, data_dir), DEFAULT_AS_OF
        ).ledger.folder

    initial_ledger_dir = run_update()
    add_input_file(data_dir, "freight_bills", BILLS[4:])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CostingLedger, "_prepare", lambda *_: 1 / 0)
        run_update()
    add_input_file(data_dir, "lane_volumes", GOODS[4:])
    assert run_update() == run_update() == initial_ledger_dir
    assert_costing_matches_sql(store, tmp_path / "all", BILLS, GOODS)
    add_input_file(data_dir, "facilities", plants("X"))
    assert run_update() != initial_ledger_dir and ("A-X",) in bag(
        store.open(WEEKLY), "ship_lane"
    )
