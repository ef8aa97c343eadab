"""Volume and cost aggregations for interplant lanes, by fiscal week and fiscal period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import AMOUNT_TYPE, coalesce_zero, total
from laneledger.functions.rules import is_false_or_null, first_matching_label
from laneledger.functions.text import lane_name
from laneledger.functions.times import date_literal
from laneledger.operators.activity import (
    STO_ACTIVITY_COLUMNS,
    is_truckload,
    is_completed_move,
)
from laneledger.operators.calendar import (
    DEFAULT_YEARS,
    YearPair,
    period_number,
    with_fiscal_week,
)
from laneledger.operators.feeds import LINE_HAUL, STOCK_TRANSFER, is_in_family
from laneledger.operators.joins import look_up
from laneledger.sources.schemas import FISCAL_COLUMNS, GO_LIVE_DATES

LANE_WEEK_KEYS = ("ship_lane", *FISCAL_COLUMNS)
LANE_PERIOD_KEYS = ("ship_lane", "fiscal_year", "fiscal_period")

# Deduplication key: bills that match on these columns are the same move, regardless of source feed.
MOVE_COLUMNS = (
    "bol",
    "ship_lane",
    "ship_year",
    "ship_week",
    "mode_group",
    "settlement_total",
)
EXPENSE_COLUMNS = (*MOVE_COLUMNS, "ship_period", "carrier_mode", "transfer")

# Column prefix and volume source feed for each mode group.
MODE_PREFIXES = {LINE_HAUL: "lh", STOCK_TRANSFER: "sto"}
VOLUME_FEEDS = {LINE_HAUL: "lh_delivery", STOCK_TRANSFER: "sto_shipment"}

# Maps each measure's short name to its column in the goods movement data.
GOODS_MEASURES = {"cube": "cube_ft", "cogs": "cogs", "weight": "weight_lb"}

VOLUME_MEASURES = ("cogs", "lh_cogs", "sto_cogs", "cube_ft", "weight_lb")
COST_MEASURES = (
    "cost",
    "lh_cost",
    "sto_cost",
    "truckload_lh_cost",
    "truckload_sto_cost",
    "total_truckload_cost",
    "ltl_cost",
)

COMPLETE_DATA = "Complete Data"


def _is_mode_group(mode_group: str) -> Column:
    return col("mode_group") == mode_group


def lane_moves(activity: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Deduplicate classified bills into moves and add their fiscal week. Supports streaming input."""
    moves = (
        activity.where(col("mode_group").isNotNull()).select(*MOVE_COLUMNS).distinct()
    )
    return with_fiscal_week(moves, fiscal_days, "ship_year", "ship_week").select(
        *MOVE_COLUMNS, *FISCAL_COLUMNS
    )


def weekly_lane_costs(
    activity: DataFrame, fiscal_days: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate trailers, spend and ``extra_aggs`` by lane and week. Cancelled moves add spend but no trailers.

    Moves are deduplicated, so ``activity`` can come directly from ``classify_and_assign_lanes``. Supports streaming input.
    """
    is_completed = col("driven")
    return (
        lane_moves(activity, fiscal_days)
        .withColumn("driven", is_completed_move())
        .groupBy(*LANE_WEEK_KEYS)
        .agg(
            count_if(is_completed).alias("total_trailers"),
            *(
                count_if(is_completed & _is_mode_group(mode)).alias(
                    f"{prefix}_trailers"
                )
                for mode, prefix in MODE_PREFIXES.items()
            ),
            total("settlement_total").alias("total_spend"),
            *(
                total("settlement_total", _is_mode_group(mode)).alias(f"{prefix}_spend")
                for mode, prefix in MODE_PREFIXES.items()
            ),
            *extra_aggs,
        )
    )


def weekly_lane_volume(lane_volumes: DataFrame) -> DataFrame:
    """Sum cube, COGS and weight by mode group, lane and the fiscal week recorded on each source row.

    Only rows from their mode group's volume feed are included.
    """
    is_linehaul, is_transfer = (
        _is_mode_group(mode) & (col("feed") == feed)
        for mode, feed in VOLUME_FEEDS.items()
    )
    return (
        lane_volumes.where(is_linehaul | is_transfer)
        .withColumn("ship_lane", lane_name("origin_plant_id", "dest_plant_id"))
        .groupBy("mode_group", *LANE_WEEK_KEYS)
        .agg(
            *(
                F.sum(measure).cast(AMOUNT_TYPE).alias(measure)
                for measure in GOODS_MEASURES.values()
            )
        )
    )


def get_lane_go_live_dates(lane_rollouts: DataFrame) -> DataFrame:
    """Return the distinct combinations of go-live dates for each lane."""
    lanes = lane_rollouts.select(
        lane_name("ship_dc", "dest_dc").alias("ship_lane"), *GO_LIVE_DATES
    )
    return lanes.where(col("ship_lane").isNotNull()).distinct()


def interfacility_weekly(
    weekly_costs: DataFrame,
    weekly_volume: DataFrame,
    lane_rollouts: DataFrame,
    as_of: str | date,
) -> DataFrame:
    """Build the weekly lane fact table by left joining volume and go-live dates to weekly costs.

    ``go_live_flag`` indicates whether co-loading was live on the lane by ``as_of``. A lane with
    multiple distinct go-live schedules gets one row per schedule for each week.
    """
    mode_aggs = {
        f"{prefix}_{name}": total(measure, _is_mode_group(mode))
        for mode, prefix in MODE_PREFIXES.items()
        for name, measure in GOODS_MEASURES.items()
    }
    pivoted_volume = weekly_volume.groupBy(*LANE_WEEK_KEYS).agg(
        *alias_columns(**mode_aggs)
    )
    volume_totals = {
        f"total_{name}": coalesce_zero(f"lh_{name}") + coalesce_zero(f"sto_{name}")
        for name in GOODS_MEASURES
    }
    is_live = coalesce(col("coload_act_go_live_dt") <= date_literal(as_of), lit(False))
    return (
        weekly_costs.join(pivoted_volume, list(LANE_WEEK_KEYS), "left")
        .transform(look_up, get_lane_go_live_dates(lane_rollouts), "ship_lane")
        .select(
            *weekly_costs.columns,
            *(
                amount.cast(AMOUNT_TYPE).alias(name)
                for name, amount in volume_totals.items()
            ),
            *(coalesce_zero(name).alias(name) for name in mode_aggs),
            *GO_LIVE_DATES,
            is_live.alias("go_live_flag"),
        )
    )


def lane_period_costs(
    expenses: DataFrame, years: YearPair = DEFAULT_YEARS, trailers: Column | None = None
) -> DataFrame:
    """Aggregate cost by lane and the fiscal period on each bill, split by mode group and truckload status.

    The trailer count defaults to the row count; pass an aggregate expression as ``trailers`` to override it.
    """
    is_linehaul = _is_mode_group(LINE_HAUL)
    is_transfer = _is_mode_group(STOCK_TRANSFER)
    is_full_truckload = is_truckload()
    cost_conditions = {
        "cost": None,
        "lh_cost": is_linehaul,
        "sto_cost": is_transfer,
        "truckload_lh_cost": is_linehaul & is_full_truckload,
        "truckload_sto_cost": is_transfer & is_full_truckload,
        "total_truckload_cost": is_full_truckload,
        "ltl_cost": is_linehaul & is_false_or_null(is_full_truckload),
    }
    return (
        expenses.where(col("ship_year").isin(*years))
        .groupBy(col("ship_year").alias("fiscal_year"), "ship_period", "ship_lane")
        .agg(
            period_number("ship_period").alias("fiscal_period"),
            *(
                total("settlement_total", condition).alias(name)
                for name, condition in cost_conditions.items()
            ),
            (count("*") if trailers is None else trailers).alias("trailers"),
        )
    )


def preaggregate_expenses(lane_bills: DataFrame) -> DataFrame:
    """Group bills by the columns needed for weekly and period costs, with the row count in ``support``.

    Stock transfers that deduplicate to one row in their activity table share the same ``transfer`` hash.
    """
    transfer_hash = when(
        is_in_family(STOCK_TRANSFER), unhex(md5(to_json(struct(*STO_ACTIVITY_COLUMNS))))
    )
    expenses = lane_bills.where(isnotnull("mode_group")).withColumn(
        "transfer", transfer_hash
    )
    return expenses.groupBy(*EXPENSE_COLUMNS).agg(count("*").alias("support"))


def period_costs_from_preaggregated(
    preaggregated: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Compute ``lane_period_costs`` from the output of ``preaggregate_expenses``.

    Duplicate line hauls count once per occurrence, while duplicate stock transfers count only once.
    """
    multiplier = when(isnull("transfer"), col("support")).otherwise(1)
    weighted_expenses = preaggregated.withColumn(
        "settlement_total", (col("settlement_total") * multiplier).cast(AMOUNT_TYPE)
    )
    return lane_period_costs(weighted_expenses, years, trailers=F.sum(multiplier))


def lane_period_volume(
    weekly_fact: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Roll up weekly volume and trailer counts by lane, fiscal period and go-live flag."""
    source_cols = ("total_cogs", "lh_cogs", "sto_cogs", "total_cube", "total_weight")
    return (
        weekly_fact.where(col("fiscal_year").isin(*years))
        .groupBy(*LANE_PERIOD_KEYS, "go_live_flag")
        .agg(
            *(
                total(source_col).alias(name)
                for name, source_col in zip(VOLUME_MEASURES, source_cols)
            ),
            F.sum("total_trailers").alias("trailers"),
        )
    )


def cost_volume_match(period_volume: DataFrame, period_costs: DataFrame) -> DataFrame:
    """Full outer join volume and costs by lane and period, flagging unmatched rows in ``data_status``.

    Null lanes and periods never match. Weekly rows with a null lane exist only because they have
    a cost, so they are also labeled ``Cost Only``. Only matched rows can be flagged as live.
    """
    costs = period_costs.select(
        *LANE_PERIOD_KEYS, *COST_MEASURES, col("trailers").alias("billed_trailers")
    )
    has_volume = col("trailers").isNotNull()
    is_matched = has_volume & col("billed_trailers").isNotNull()
    status_rules = {
        COMPLETE_DATA: is_matched,
        "Volume Only": has_volume & col("ship_lane").isNotNull(),
    }
    return (
        period_volume.join(costs, list(LANE_PERIOD_KEYS), "full")
        .groupBy(
            *LANE_PERIOD_KEYS,
            *alias_columns(
                go_live_flag=is_matched & col("go_live_flag"),
                data_status=first_matching_label(status_rules, "Cost Only"),
            ),
        )
        .agg(
            *(total(name).alias(name) for name in (*VOLUME_MEASURES, *COST_MEASURES)),
            F.sum(coalesce("trailers", "billed_trailers")).alias("trailers"),
        )
    )
