"""Incrementally maintain the weekly lane facts and both waterfalls as bills and goods arrive late or are retracted.

A *ledger* of running aggregates is stored alongside the three result tables. Each ledger row tracks its number of
contributing rows in ``support`` and is deleted when that reaches 0 (Gupta et al., 1993). To apply a batch:

1. Bills are deduplicated, so a bill's effect depends on the other bills for the same move. The ledger's ``expenses``
   are pruned to the batch's week partitions, filtered to its moves, and costed before and after the batch.
2. The delta is added to the lane-week and lane-period totals. Goods are purely additive.
3. The weekly facts and the cost waterfall are recomputed for the affected lanes, and the mix waterfall for the
   periods containing the affected weeks. No source table is read.

New totals are written to a write-ahead journal before being upserted. The upsert is idempotent, so the next call
completes an interrupted batch and each batch takes effect exactly once.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
)

from laneledger.functions.text import lane_name
from laneledger.loading.arrivals import FileListing, read_new_files
from laneledger.loading.upserts import swap_rows
from laneledger.operators import activity, lanes, mix, waterfall
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair, is_in_first_weeks
from laneledger.operators.joins import look_up, prefilter_by_keys
from laneledger.operators.lanes import (
    EXPENSE_COLUMNS,
    GOODS_MEASURES,
    LANE_PERIOD_KEYS,
    LANE_WEEK_KEYS,
    MOVE_COLUMNS,
)
from laneledger.operators.waterfall import ConfidenceThresholds
from laneledger.session import run_concurrently, materialize
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.layout import TableLayout
from laneledger.sources.schemas import PARTITION_COLUMNS, SCHEMAS, conform_to_schema
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables

WEEKLY = "interfacility_weekly"
COST_WATERFALL = "lane_cost_waterfall"
MIX_WATERFALL = "lane_mix_waterfall"
GROWING = ("freight_bills", "lane_volumes")
LOOKUPS = ("facilities", "fiscal_days", "lane_rollouts")

# Key columns of each ledger table. All other columns are additive measures.
TABLE_KEYS = {
    "expenses": (*EXPENSE_COLUMNS, "four_weeks"),
    "weekly_costs": LANE_WEEK_KEYS,
    "period_costs": (*LANE_PERIOD_KEYS, "ship_period"),
    "weekly_goods": (
        "feed",
        "mode_group",
        "origin_plant_id",
        "dest_plant_id",
        *LANE_WEEK_KEYS,
    ),
}
EXPENSE_LAYOUT = TableLayout(("ship_year", "four_weeks"))

SETTINGS = "_settings.json"
PREPARED = "_prepared"
DONE = "_done"


class Batch(NamedTuple):
    """Inserts and retractions for ``freight_bills`` and ``lane_volumes``. Each retraction removes one copy of a row."""

    bills: DataFrame | None = None
    goods: DataFrame | None = None
    withdrawn_bills: DataFrame | None = None
    withdrawn_goods: DataFrame | None = None


def _union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in dfs[0].dtypes
        if name not in keys
    )
    return reduce(DataFrame.unionByName, dfs).groupBy(*keys).agg(*sums)


def _subtract_totals(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> DataFrame:
    return _union_and_sum(
        keys,
        left,
        right.withColumns(
            {name: -col(name) for name in right.columns if name not in keys}
        ),
    )


def _prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in the materialized ``keys_df``. Null-safe, but may keep all rows of a few extra keys."""
    key_hash = xxhash64(*keys).alias("key_hash")
    return prefilter_by_keys(df.select("*", key_hash), keys_df.select(key_hash)).drop(
        "key_hash"
    )


def _aggregate_expenses(
    bills: DataFrame, facilities: DataFrame, years: YearPair
) -> DataFrame:
    expenses = lanes.preaggregate_expenses(
        activity.classify_and_assign_lanes(bills, facilities, years)
    )
    return expenses.withColumn("four_weeks", shiftright("ship_week", 2))


def _aggregate_weekly_goods(lines: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).cast("decimal(28,6)").alias(name)
        for name in GOODS_MEASURES.values()
    )
    lines_with_lane = lines.withColumn(
        "ship_lane", lane_name("origin_plant_id", "dest_plant_id")
    )
    return lines_with_lane.groupBy(*TABLE_KEYS["weekly_goods"]).agg(
        *sums, count("*").alias("support")
    )


def _aggregate_costs(
    expenses: DataFrame, fiscal_days: DataFrame, years: YearPair
) -> dict[str, DataFrame]:
    """Aggregate weekly and period costs. ``expenses`` must contain all rows for each move it covers."""
    return {
        "weekly_costs": lanes.weekly_lane_costs(
            expenses, fiscal_days, count("*").alias("support")
        ),
        "period_costs": lanes.period_costs_from_preaggregated(
            expenses, years
        ).withColumn("support", col("trailers")),
    }


class CostingLedger:
    """Maintains the three result tables in ``store`` and their ledger. Supports only one writer at a time.

    The ledger snapshots its lookups and parameters when opened, so a bill is retracted from the lane it was
    originally assigned to. Call ``open`` again to rebuild when they change.
    """

    def __init__(self, store: Store):
        self.spark, self.results = store.spark, store
        ledgers_dir = HadoopDirectory(self.spark, f"{store.folder}/_ledgers")
        versions = [
            name
            for name in ledgers_dir.names()
            if ledgers_dir.has(f"{name}/{SETTINGS}")
        ]
        if not versions:
            raise FileNotFoundError(f"No ledger has been opened in {store.folder}")
        self.ledger = Store(self.spark, f"{store.folder}/_ledgers/{versions[-1]}")
        self.listings = HadoopDirectory(self.spark, f"{self.ledger.folder}/_inputs")
        self.as_of, years, rate_cap = json.loads(
            HadoopDirectory(self.spark, self.ledger.folder).read_text(SETTINGS)
        )
        self.years = YearPair(*years)
        self.confidence = ConfidenceThresholds(rate_cap=rate_cap)

    @classmethod
    def open(
        cls,
        store: Store,
        tables: Tables,
        as_of: str,
        years: YearPair = DEFAULT_YEARS,
        rate_cap: float = ConfidenceThresholds().rate_cap,
    ) -> "CostingLedger":
        """Build a new ledger and the results from scratch, reading each source once. Resets the batch history."""
        ledgers_path = f"{store.folder}/_ledgers"
        version = (
            max(map(int, HadoopDirectory(store.spark, ledgers_path).names()), default=0)
            + 1
        )
        version_dir = HadoopDirectory(store.spark, f"{ledgers_path}/{version:010d}")
        version_dir.create_text(SETTINGS, json.dumps([as_of, years, rate_cap]))
        ledger = cls(store)
        ledger._build(tables)
        version_dir.create_text(DONE, "")
        return ledger

    def restate(self, name: str, batch: Batch) -> bool:
        """Apply the batch and return True, or return False if a batch with this name was already applied.

        A batch that retracts an unknown bill, or more goods lines than a lane-week contains, is rejected and changes
        nothing. The ledger cannot verify that a retracted goods line's values match a line that was added.
        """
        if not HadoopDirectory(self.spark, self.ledger.folder).has(DONE):
            raise RuntimeError(
                f"Opening the ledger in {self.results.folder} was not finished; open it again"
            )
        batches_path = f"{self.ledger.folder}/_batches"
        journals = HadoopDirectory(self.spark, batches_path)
        for journal_name in journals.names():
            if not journals.has(f"{journal_name}/{DONE}") and journals.has(
                f"{journal_name}/{PREPARED}"
            ):
                self._apply(Store(self.spark, f"{batches_path}/{journal_name}"))
        journal = Store(
            self.spark, f"{batches_path}/batch-{quote(name, safe='').replace('%', '+')}"
        )
        if HadoopDirectory(self.spark, journal.folder).has(DONE):
            return False
        self._prepare(journal, batch)
        self._apply(journal)
        return True

    def superseded(self) -> list[str]:
        """List directories that can be expired: old ledgers, old ledger table versions and completed batches' totals.

        Marker files of completed batches are excluded because they prevent a batch from being applied twice.
        """

        def list_children(path: str) -> list[str]:
            return [
                f"{path}/{name}" for name in HadoopDirectory(self.spark, path).names()
            ]

        paths = [
            ledger_path
            for ledger_path in list_children(f"{self.results.folder}/_ledgers")
            if ledger_path < self.ledger.folder
        ]
        for table in self.ledger.names():
            paths += self.ledger.table(table).superseded()
        for journal_path in list_children(f"{self.ledger.folder}/_batches"):
            if HadoopDirectory(self.spark, journal_path).has(DONE):
                paths += list_children(journal_path)
        return paths

    def _read(self, table: str) -> DataFrame:
        return self.ledger.table(table).read()

    def _build(self, tables: Tables) -> None:
        def write_tables(store: Store, dfs: dict[str, DataFrame]) -> None:
            partition_columns = PARTITION_COLUMNS | {
                "expenses": EXPENSE_LAYOUT.partition_by
            }

            def write_table(name: str) -> None:
                store.table(name).replace(
                    dfs[name], partition_by=partition_columns.get(name, ())
                )

            run_concurrently(self.spark, write_table, dfs)

        expenses = _aggregate_expenses(
            tables.freight_bills, tables.facilities, self.years
        )
        goods = tables.lane_volumes
        lookups = {name: getattr(tables, name) for name in LOOKUPS}
        write_tables(
            self.ledger,
            {
                "expenses": expenses,
                "weekly_goods": _aggregate_weekly_goods(goods),
                **lookups,
            },
        )
        write_tables(
            self.ledger,
            _aggregate_costs(
                self._read("expenses"), self._read("fiscal_days"), self.years
            ),
        )
        write_tables(
            self.results,
            {
                WEEKLY: self._weekly(
                    self._read("weekly_costs"), self._read("weekly_goods")
                )
            },
        )
        weekly_facts = self.results.table(WEEKLY).read()
        cost_waterfall = self._cost_waterfall(weekly_facts, self._read("period_costs"))
        write_tables(
            self.results,
            {
                COST_WATERFALL: cost_waterfall,
                MIX_WATERFALL: self._mix_waterfall(weekly_facts),
            },
        )

    def _weekly(self, costs: DataFrame, goods: DataFrame) -> DataFrame:
        volume = lanes.weekly_lane_volume(goods)
        return lanes.interfacility_weekly(
            costs.drop("support"), volume, self._read("lane_rollouts"), self.as_of
        )

    def _cost_waterfall(
        self, weekly_facts: DataFrame, period_costs: DataFrame
    ) -> DataFrame:
        matched_df = lanes.cost_volume_match(
            lanes.lane_period_volume(weekly_facts, self.years), period_costs
        )
        return waterfall.lane_cost_waterfall(
            waterfall.pivot_years(matched_df, self.years), self.years, self.confidence
        )

    def _mix_waterfall(self, weekly_facts: DataFrame) -> DataFrame:
        return mix.lane_mix_waterfall(
            mix.lane_mix(weekly_facts, self.years), self.years, self.confidence
        )

    def _prepare(self, journal: Store, batch: Batch) -> None:
        """Write the updated totals for all affected keys to the journal, without modifying the ledger or results."""

        def compute_delta(
            table: str,
            source: str,
            aggregate: Callable[[DataFrame], DataFrame],
            *changes,
        ) -> DataFrame:
            empty_df = self.spark.read.schema(SCHEMAS[source]).parquet().limit(0)
            inserts, retractions = (
                aggregate(empty_df if df is None else conform_to_schema(df, source))
                for df in changes
            )
            return materialize(
                _subtract_totals(TABLE_KEYS[table], inserts, retractions)
            )

        def write_journal(
            table: str, before_df: DataFrame, delta: DataFrame
        ) -> DataFrame:
            retraction_error = raise_error(
                f"The batch withdraws rows that the ledger's {table} do not hold"
            )
            support = when(col("support") < 0, retraction_error).otherwise(
                col("support")
            )
            prepared_tables.append(table)
            return journal.table(table).replace(
                _union_and_sum(TABLE_KEYS[table], before_df, delta).withColumn(
                    "support", support
                )
            )

        def prepare_totals(table: str, delta: DataFrame) -> None:
            write_journal(
                table,
                _prefilter_by_keys(self._read(table), delta, TABLE_KEYS[table]),
                delta,
            )

        def prepare_goods(*changes: DataFrame | None) -> None:
            prepare_totals(
                "weekly_goods",
                compute_delta(
                    "weekly_goods", "lane_volumes", _aggregate_weekly_goods, *changes
                ),
            )

        def prepare_bills(*changes: DataFrame | None) -> None:
            facilities = self._read("facilities")
            fiscal_days = self._read("fiscal_days")
            delta = compute_delta(
                "expenses",
                "freight_bills",
                lambda bills: _aggregate_expenses(bills, facilities, self.years),
                *changes,
            )
            pruned_df = self._read("expenses").where(
                EXPENSE_LAYOUT.within_sql(EXPENSE_LAYOUT.partitions_of(delta))
            )
            before_df = materialize(_prefilter_by_keys(pruned_df, delta, MOVE_COLUMNS))
            after_df = write_journal("expenses", before_df, delta).where(
                col("support") > 0
            )
            new_costs, old_costs = (
                _aggregate_costs(expenses, fiscal_days, self.years)
                for expenses in (after_df, before_df)
            )
            cost_deltas = {
                table: _subtract_totals(
                    TABLE_KEYS[table], new_costs[table], old_costs[table]
                )
                for table in new_costs
            }
            run_concurrently(
                self.spark,
                lambda table: prepare_totals(table, materialize(cost_deltas[table])),
                cost_deltas,
            )

        prepared_tables = []
        step_inputs = {
            prepare_bills: (batch.bills, batch.withdrawn_bills),
            prepare_goods: (batch.goods, batch.withdrawn_goods),
        }
        run_concurrently(
            self.spark,
            lambda step: step(*step_inputs[step]),
            [step for step in step_inputs if any(step_inputs[step])],
        )
        HadoopDirectory(self.spark, journal.folder).create_text(
            PREPARED, json.dumps(prepared_tables)
        )

    def _apply(self, journal: Store) -> None:
        """Upsert the journal's totals into the ledger and recompute the affected results."""
        journal_dir = HadoopDirectory(self.spark, journal.folder)
        totals = {
            table: journal.table(table).read()
            for table in json.loads(journal_dir.read_text(PREPARED))
        }

        def upsert_totals(table: str) -> None:
            swap_rows(
                self.ledger.table(table),
                totals[table].where(col("support") > 0),
                TABLE_KEYS[table],
                totals[table],
            )

        if totals:
            run_concurrently(self.spark, upsert_totals, totals)
            self._restate_results(
                {table: df for table, df in totals.items() if table != "expenses"}
            )
        journal_dir.create_text(DONE, "")

    def _restate_results(self, totals: dict[str, DataFrame]) -> None:
        def select_distinct(column: Column | str, tables: list[DataFrame]) -> DataFrame:
            return materialize(
                reduce(DataFrame.union, (df.select(column) for df in tables)).distinct()
            )

        # Wrap the join key in a struct to make it null-safe, so unknown (null) lanes are treated as one lane.
        lane_key = struct("ship_lane").alias("lane_key")
        affected_lanes = select_distinct(lane_key, list(totals.values()))

        def read_affected_lanes(table: str) -> DataFrame:
            return look_up(
                self._read(table).select("*", lane_key),
                affected_lanes,
                "lane_key",
                "left_semi",
            ).drop("lane_key")

        def upsert_lanes(name: str, df: DataFrame, lane_col: str) -> None:
            swap_rows(
                self.results.table(name),
                df,
                [lane_col],
                affected_lanes.select(col("lane_key.ship_lane").alias(lane_col)),
            )

        def update_weekly_and_mix() -> None:
            upsert_lanes(WEEKLY, weekly_facts, "ship_lane")
            weekly_totals = [
                df.where(is_in_first_weeks("year_week"))
                for df in totals.values()
                if "year_week" in df.columns
            ]
            periods = select_distinct("fiscal_period", weekly_totals)
            if not periods.isEmpty():
                affected_facts = look_up(
                    self.results.table(WEEKLY).read(),
                    periods,
                    "fiscal_period",
                    "left_semi",
                )
                swap_rows(
                    self.results.table(MIX_WATERFALL),
                    self._mix_waterfall(affected_facts),
                    periods.columns,
                    periods,
                )

        weekly_facts = materialize(
            self._weekly(
                read_affected_lanes("weekly_costs"), read_affected_lanes("weekly_goods")
            )
        )
        cost_waterfall = self._cost_waterfall(
            weekly_facts, read_affected_lanes("period_costs")
        )
        steps = update_weekly_and_mix, lambda: upsert_lanes(
            COST_WATERFALL, cost_waterfall, "lane"
        )
        run_concurrently(self.spark, lambda step: step(), steps)


def _apply_new_files(ledger: CostingLedger, files: FileListing) -> bool:
    """Apply files added since the last saved listing. Return False if the changes cannot be applied incrementally."""
    listing_names = ledger.listings.names()
    recent_listings = [
        json.loads(ledger.listings.read_text(name)) for name in listing_names[-2:]
    ]
    new_data = (
        read_new_files(ledger.spark, recent_listings[-1], files, GROWING)
        if recent_listings
        else None
    )
    if new_data is None:
        return False

    def apply_batch(batch_id: int, dfs: dict[str, DataFrame]) -> None:
        ledger.restate(f"files {batch_id}", Batch(*map(dfs.get, GROWING)))

    if len(recent_listings) > 1:
        apply_batch(
            len(listing_names) - 1,
            read_new_files(ledger.spark, *recent_listings, GROWING),
        )
    if new_data:
        ledger.listings.create_text(f"{len(listing_names):010d}", json.dumps(files))
        apply_batch(len(listing_names), new_data)
    return True


def update_costing(
    store: Store, tables: Tables, as_of: str, years: YearPair = DEFAULT_YEARS
) -> CostingLedger:
    """Incrementally update the results from ``tables``, which must be backed by Parquet files.

    Bill and goods files added since the last call form one batch. A full build runs on the first call, and whenever
    the parameters or a lookup changed or a file was deleted or rewritten. Each file listing is saved before its
    batch starts, so the next call can replay an interrupted batch.
    """
    files = tables.files(*GROWING, *LOOKUPS)
    ledger = None
    with suppress(FileNotFoundError):
        ledger = CostingLedger(store)
    if (
        not ledger
        or (ledger.as_of, ledger.years) != (as_of, years)
        or not _apply_new_files(ledger, files)
    ):
        ledger = CostingLedger.open(store, tables, as_of, years)
        ledger.listings.create_text(f"{0:010d}", json.dumps(files))
    return ledger
