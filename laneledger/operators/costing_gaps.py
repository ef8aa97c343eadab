"""Data quality issues that distort the cost waterfalls: ambiguous facilities, mislabelled periods and unbilled goods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import total
from laneledger.functions.rules import first_matching_label
from laneledger.functions.text import substring_before_dash
from laneledger.operators import activity
from laneledger.operators.calendar import (
    DEFAULT_YEARS,
    YearPair,
    period_number,
    with_fiscal_week,
)
from laneledger.operators.feeds import LINE_HAUL, is_in_family
from laneledger.operators.joins import look_up
from laneledger.session import materialize
from laneledger.sources.schemas import FISCAL_COLUMNS


def ambiguous_facilities(
    bills: DataFrame, facilities: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Find billed sites with multiple facility entries, which cause join fan-out in the activity tables.

    ``finding`` is ``rival`` if the entries refer to different plants and ``repeated`` otherwise. ``added_spend`` sums
    to the spend that deduplicating the sites would remove from both activity tables. Line-haul rows fan out once per
    entry, but stock transfers only once per distinct set of output values. If both endpoints are ambiguous, the origin
    is attributed its duplicates of the bill, and the destination its duplicates of all the resulting rows.
    """
    site_keys = ["site_name", "zip_5"]
    plant = struct("dc_name", "sto_transactional_id", "lh_transactional_id")
    transfer_columns = [
        "xd_flag",
        "dc_name",
        coalesce("sto_transactional_id", activity.extract_plant_id("dc_name")),
    ]
    site_counts = facilities.groupBy(*site_keys).agg(
        *alias_columns(
            entries=F.count("*"),
            finding=first_matching_label(
                {"rival": count_distinct(plant) > 1}, default="repeated"
            ),
            origin_forms=count_distinct(struct(*transfer_columns)),
            dest_forms=count_distinct(struct(*transfer_columns, "bus_org")),
        )
    )
    ambiguous_sites = materialize(site_counts.where(col("entries") > 1))

    bills_without_facilities = activity.classify_and_assign_lanes(
        bills, facilities.limit(0), years
    )
    activity_rows = activity.linehaul_activity(bills_without_facilities).unionByName(
        activity.sto_activity(bills_without_facilities), allowMissingColumns=True
    )
    fanout_factors = {}
    for endpoint in ("origin", "dest"):
        keyed_rows = activity_rows.withColumns(
            {
                "site_name": col(f"{endpoint}_name"),
                "zip_5": substring_before_dash(f"{endpoint}_zip"),
            }
        )
        activity_rows = look_up(
            keyed_rows,
            ambiguous_sites.select(*site_keys, struct("*").alias(endpoint)),
            site_keys,
        )
        match_count = when(
            is_in_family(LINE_HAUL), col(f"{endpoint}.entries")
        ).otherwise(col(f"{endpoint}.{endpoint}_forms"))
        fanout_factors[endpoint] = coalesce(match_count, lit(1))
    duplicate_counts = {
        "origin": fanout_factors["origin"] - 1,
        "dest": fanout_factors["origin"] * (fanout_factors["dest"] - 1),
    }
    endpoint_structs = [
        struct(*alias_columns(site=endpoint, added=col("settlement_total") * count))
        for endpoint, count in duplicate_counts.items()
    ]
    return (
        activity_rows.select(inline(array(*endpoint_structs)))
        .where(isnotnull("site"))
        .groupBy(*(f"site.{name}" for name in (*site_keys, "entries", "finding")))
        .agg(*alias_columns(bill_ends=F.count("*"), added_spend=total("added")))
    )


def mislabelled_periods(expenses: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Aggregate expenses whose month label does not match their week's period, by feed, year, month and period.

    Costs are assigned to periods by month and goods by week, so a mismatch separates a bill from its goods.
    """
    labelled_period = period_number("ship_period")
    finding_rules = {
        "unknown_week": isnull("fiscal_period"),
        "unknown_month": labelled_period.isNull(),
        "other_period": labelled_period != col("fiscal_period"),
    }
    return (
        with_fiscal_week(expenses, fiscal_days, "ship_year", "ship_week")
        .withColumn("finding", first_matching_label(finding_rules))
        .where(isnotnull("finding"))
        .groupBy("feed", "ship_year", "ship_period", "fiscal_period", "finding")
        .agg(*alias_columns(row_count=F.count("*"), spend=total("settlement_total")))
    )


def unbilled_goods(
    weekly_volume: DataFrame, weekly_costs: DataFrame, fiscal_days: DataFrame
) -> DataFrame:
    """Find weekly volume excluded from the lane fact table because its lane and week have no cost.

    ``finding`` is the first matching reason: ``unknown_lane``, ``off_calendar`` (the fiscal columns match no
    calendar week), ``billed_week_before`` (the goods were probably booked late) or ``no_bill``.
    """
    week_starts = fiscal_days.groupBy(*FISCAL_COLUMNS).agg(
        F.min("date_date").alias("week_start")
    )
    days_after_bill = col("days_after_bill")
    billed_lane_weeks = (
        look_up(weekly_costs, week_starts, FISCAL_COLUMNS, "inner")
        .withColumn("days_after_bill", explode(lit([0, 7])))
        .groupBy(
            "ship_lane", date_add("week_start", days_after_bill).alias("week_start")
        )
        .agg(F.min(days_after_bill).alias("days_after_bill"))
    )
    finding_rules = {
        "unknown_lane": isnull("ship_lane"),
        "off_calendar": isnull("week_start"),
        "billed_week_before": days_after_bill.isNotNull(),
    }
    return (
        look_up(weekly_volume, week_starts, FISCAL_COLUMNS)
        .join(billed_lane_weeks, ["ship_lane", "week_start"], "left")
        .where(~days_after_bill.eqNullSafe(0))
        .select(
            *weekly_volume.columns,
            first_matching_label(finding_rules, default="no_bill").alias("finding"),
        )
    )
