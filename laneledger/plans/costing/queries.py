"""Queries for each lane costing stage, from staged bills through weekly lane facts to the cost and mix waterfalls.

Each query starts from the source tables; ``interfacility_refresh`` runs all stages and writes each output.
Queries that write a table use ``output_dir``, which defaults to the cluster's shared directory.
``years`` specifies the two fiscal years to compare and determines which feeds are costed. ``rate_cap`` caps the
freight rate of low-confidence lanes; set it to infinity for uncapped effects.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import activity, feeds, lane_trends, lanes, mix, waterfall
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.waterfall import ConfidenceThresholds
from laneledger.session import checkpoint, materialize
from laneledger.sources.csv_files import read_period_alignment
from laneledger.sources.store import Store, register_view
from laneledger.sources.tables import Source, Tables, open_tables

# Default go-live cutoff: a lane must share trailers by this date to count as live.
DEFAULT_AS_OF = "2026-02-01"

DEFAULT_RATE_CAP = ConfidenceThresholds().rate_cap

COSTING_SOURCES = (
    "freight_bills",
    "facilities",
    "fiscal_days",
    "lane_volumes",
    "lane_rollouts",
)

# Weekly lane fact columns required by the two waterfalls.
WATERFALL_INPUT_COLUMNS = (
    *lanes.LANE_PERIOD_KEYS,
    "year_week",
    "go_live_flag",
    "total_trailers",
    "total_spend",
    "total_cogs",
    "lh_cogs",
    "sto_cogs",
    "total_cube",
    "total_weight",
)


class LaneFacts(NamedTuple):
    """Expenses included in costing and the weekly lane facts derived from them."""

    expenses: DataFrame
    weekly: DataFrame


def build_lane_bills(tables: Tables, years: YearPair) -> DataFrame:
    return activity.classify_and_assign_lanes(
        tables.freight_bills, tables.facilities, years
    )


def build_weekly_facts(
    tables: Tables, classified_bills: DataFrame, as_of: str
) -> DataFrame:
    costs = lanes.weekly_lane_costs(classified_bills, tables.fiscal_days)
    volume = lanes.weekly_lane_volume(tables.lane_volumes)
    return lanes.interfacility_weekly(costs, volume, tables.lane_rollouts, as_of)


def _build_lane_facts(tables: Tables, as_of: str, years: YearPair) -> LaneFacts:
    expenses = checkpoint(
        lanes.preaggregate_expenses(
            build_lane_bills(tables.require(*COSTING_SOURCES), years)
        )
    )
    return LaneFacts(expenses, build_weekly_facts(tables, expenses, as_of))


def build_waterfall_facts(tables: Tables, as_of: str, years: YearPair) -> LaneFacts:
    """Materialize lane facts for reuse as the ``source`` of both waterfalls with the same ``as_of`` and ``years``."""
    expenses, weekly_facts = _build_lane_facts(tables, as_of, years)
    return LaneFacts(
        expenses,
        materialize(
            weekly_facts.where(weekly_facts.fiscal_year.isin(*years)).select(
                *WATERFALL_INPUT_COLUMNS
            )
        ),
    )


def _weekly_facts_from_source(
    spark: SparkSession, source: Source | LaneFacts, as_of: str, years: YearPair
) -> DataFrame:
    if isinstance(source, LaneFacts):
        return source.weekly
    tables = open_tables(spark, source).require(*COSTING_SOURCES)
    return build_weekly_facts(tables, build_lane_bills(tables, years), as_of)


def bill_lanes(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Resolve each freight bill's origin plant, destination plant and lane."""
    tables = open_tables(spark, source)
    return activity.bill_lanes(tables.freight_bills, tables.facilities, years)


def sto_expense_rules(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return all staged stock-transfer bills with expense and trailer flags."""
    return feeds.apply_expense_rules(
        open_tables(spark, source).freight_bills, feeds.STOCK_TRANSFER, years
    )


def linehaul_expense_rules(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return all staged line-haul bills with expense and trailer flags."""
    return feeds.apply_expense_rules(
        open_tables(spark, source).freight_bills, feeds.LINE_HAUL, years
    )


def sto_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Rebuild the stock-transfer activity table from its five feeds and return the stored rows."""
    activity_df = activity.sto_activity(
        build_lane_bills(open_tables(spark, source), years)
    )
    return Store(spark, output_dir).publish("sto_activity", activity_df)


def linehaul_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Rebuild the line-haul activity table from its three feeds and return the stored rows."""
    activity_df = activity.linehaul_activity(
        build_lane_bills(open_tables(spark, source), years)
    )
    return Store(spark, output_dir).publish("linehaul_activity", activity_df)


def lane_moves(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return distinct line-haul and stock-transfer moves with their lane, fiscal week and amount."""
    tables = open_tables(spark, source)
    return lanes.lane_moves(build_lane_bills(tables, years), tables.fiscal_days)


def weekly_lane_costs(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate line-haul and stock-transfer trailer counts and spend by lane and fiscal week."""
    tables = open_tables(spark, source)
    return lanes.weekly_lane_costs(build_lane_bills(tables, years), tables.fiscal_days)


def weekly_lane_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line-haul and stock-transfer cube, COGS and weight by lane and fiscal week."""
    return lanes.weekly_lane_volume(open_tables(spark, source).lane_volumes)


def interfacility_weekly(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Rebuild the weekly lane fact table and return the stored rows."""
    weekly_facts = _weekly_facts_from_source(spark, source, as_of, years)
    return Store(spark, output_dir).publish("interfacility_weekly", weekly_facts)


def lane_period_costs(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate line-haul, stock-transfer and truckload freight cost by lane and fiscal month label."""
    return lanes.lane_period_costs(
        activity.select_expenses(build_lane_bills(open_tables(spark, source), years)),
        years,
    )


def lane_period_volume(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Aggregate COGS, cube, weight and trailer counts by lane and fiscal period."""
    return lanes.lane_period_volume(
        _weekly_facts_from_source(spark, source, as_of, years), years
    )


def cost_volume_match(
    spark: SparkSession,
    source: Source | LaneFacts,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Join freight cost to volume by lane and period, flagging unmatched rows on either side."""
    facts = (
        source
        if isinstance(source, LaneFacts)
        else _build_lane_facts(open_tables(spark, source), as_of, years)
    )
    volume = lanes.lane_period_volume(facts.weekly, years)
    return lanes.cost_volume_match(
        volume, lanes.period_costs_from_preaggregated(facts.expenses, years)
    )


def lane_year_compare(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Pivot metrics by year for each lane and period, with ratios and completeness labels."""
    cost_volume = cost_volume_match(spark, source, as_of=as_of, years=years)
    return waterfall.cast_decimals_to_double(waterfall.pivot_years(cost_volume, years))


def lane_cost_waterfall(
    spark: SparkSession,
    source: Source | LaneFacts,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
    rate_cap: float = DEFAULT_RATE_CAP,
) -> DataFrame:
    """Decompose lane-period cost changes into volume, leverage, trailer rate and fill effects, and register a view."""
    pivoted_df = waterfall.pivot_years(
        cost_volume_match(spark, source, as_of=as_of, years=years), years
    )
    effects = waterfall.lane_cost_waterfall(
        pivoted_df, years, ConfidenceThresholds(rate_cap=rate_cap)
    )
    return register_view(effects, "lane_cost_waterfall")


def top_cost_moves(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    count: int = 10,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Return the top-ranked lanes in each period of the cost waterfall."""
    pivoted_df = waterfall.pivot_years(
        cost_volume_match(spark, source, as_of=as_of, years=years), years
    )
    return waterfall.top_cost_moves(
        waterfall.lane_cost_waterfall(pivoted_df, years), count, years
    )


def lane_mix(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Compute each lane's share of first-quarter COGS in both years and its cost under the other year's mix."""
    return waterfall.cast_decimals_to_double(
        mix.lane_mix(_weekly_facts_from_source(spark, source, as_of, years), years)
    )


def lane_mix_waterfall(
    spark: SparkSession,
    source: Source | LaneFacts,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
    rate_cap: float = DEFAULT_RATE_CAP,
) -> DataFrame:
    """Decompose Q1 cost changes into volume, rate and mix effects for lanes active in both years, and register a view."""
    lane_shares = mix.lane_mix(
        _weekly_facts_from_source(spark, source, as_of, years), years
    )
    return register_view(
        mix.lane_mix_waterfall(
            lane_shares, years, ConfidenceThresholds(rate_cap=rate_cap)
        ),
        "lane_mix_waterfall",
    )


def golive_period_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
    rate_cap: float = DEFAULT_RATE_CAP,
) -> DataFrame:
    """Compare COGS, cost and waterfall effects for go-live and non-go-live lanes by period."""
    lane_shares = mix.lane_mix(
        _weekly_facts_from_source(spark, source, as_of, years), years
    )
    effects = mix.lane_mix_waterfall(
        lane_shares, years, ConfidenceThresholds(rate_cap=rate_cap)
    )
    return mix.golive_period_summary(effects, years=years)


def aligned_period_spend(
    spark: SparkSession,
    source: Source,
    *,
    alignment_csv: str | None = None,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Compare lane spend between a 53-week and a 52-week year using aligned periods.

    ``alignment_csv`` is the path to a week-to-period mapping that overrides the fiscal calendar's alignment.
    """
    tables = open_tables(spark, source)
    alignment = (
        read_period_alignment(spark, alignment_csv)
        if alignment_csv
        else tables.fiscal_days
    )
    return lane_trends.aligned_period_spend(
        weekly_lane_costs(spark, tables, years=years), alignment, years
    )


def golive_before_after(
    spark: SparkSession,
    source: Source,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Compare each lane's trailer fill and cost in the 13 weeks before and after its trailer-sharing go-live."""
    tables = open_tables(spark, source)
    weekly_facts = _weekly_facts_from_source(spark, tables, as_of, years)
    return lane_trends.golive_before_after(
        weekly_facts, tables.lane_rollouts, tables.fiscal_days, as_of
    )


def lane_cost_spikes(
    spark: SparkSession,
    source: Source,
    *,
    factor: float = 1.5,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Compute cost per trailer by lane and week, flagging spikes above the lane's trailing 13-week baseline."""
    tables = open_tables(spark, source)
    costs = weekly_lane_costs(spark, tables, years=years)
    return lane_trends.lane_cost_spikes(costs, tables.fiscal_days, factor=factor)


def lane_backhaul_balance(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Compare traffic in both directions for each plant pair to identify empty backhauls."""
    return lane_trends.lane_backhaul_balance(
        build_lane_bills(open_tables(spark, source), years)
    )
