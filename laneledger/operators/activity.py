"""Build activity tables from staged freight bills: filter for eligibility, classify, and assign plant-to-plant lanes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    regexp_extract,
    struct,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column, alias_columns
from laneledger.functions.text import substring_before_dash, lane_name, mentions
from laneledger.operators import feeds
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.feeds import (
    LINE_HAUL,
    STOCK_TRANSFER,
    is_from_feeds,
    is_in_family,
)
from laneledger.operators.grouping import deduplicate_wide_rows
from laneledger.operators.joins import look_up

LANE_COLUMNS = (
    "origin_xd_flag",
    "origin_plant_name",
    "origin_id_original",
    "origin_plant_id",
    "dest_xd_flag",
    "dest_source_business",
    "dest_plant_name",
    "dest_id_original",
    "dest_plant_id",
    "ship_lane",
)

STO_ACTIVITY_COLUMNS = (
    "feed",
    "bol",
    "po_number",
    "ship_period",
    "ship_week",
    "ship_year",
    "bu",
    "origin_name",
    "origin_code",
    "origin_cc",
    "dest_name",
    "dest_code",
    "dest_cc",
    "settlement_total",
    "create_date",
    "actual_ship",
    "pro_number",
    "origin_zip",
    "dest_zip",
    "division",
    "region_name",
    "network_name",
    "carrier_mode",
    *feeds.STO_RULE_COLUMNS,
    "sto_trl",
    "mode_group",
    *LANE_COLUMNS,
)

LINEHAUL_ACTIVITY_COLUMNS = (
    "feed",
    "create_date",
    "invoice_date",
    "actual_ship",
    "bol",
    "pro_number",
    "scac",
    "origin_name",
    "origin_zip",
    "origin_code",
    "origin_cc",
    "dest_name",
    "dest_zip",
    "dest_code",
    "dest_cc",
    "settlement_total",
    "invoice_number",
    "invoice_gl",
    "po_number",
    "invoice_weight",
    "carrier_mode",
    "gl_account_match",
    "division",
    "region_name",
    "network_name",
    "bu",
    "ship_period",
    "ship_week",
    "ship_year",
    *feeds.LINEHAUL_RULE_COLUMNS,
    "mode_group",
    *LANE_COLUMNS,
)


def extract_plant_id(dc_name: ColumnOrName) -> Column:
    """Extract the ID from a plant name: ``QV11`` from ``QV11-City``, ``601`` from ``PRO601-City``.

    A ``PRO`` name without a dash yields an empty string.
    """
    dc_name = as_column(dc_name)
    after_prefix = regexp_extract(dc_name, "^PRO([^-]*)-", 1)
    return when(dc_name.startswith("PRO"), after_prefix).otherwise(
        substring_before_dash(dc_name)
    )


def explode_bill_endpoints(bills: DataFrame) -> DataFrame:
    """Explode each bill into an origin row and a destination row, each with its ``site_name`` and ``zip_5``."""
    endpoints = [
        struct(
            *alias_columns(
                site_name=f"{endpoint}_name",
                zip_5=substring_before_dash(f"{endpoint}_zip"),
            )
        )
        for endpoint in ("origin", "dest")
    ]
    return bills.select("*", inline(array(*endpoints)))


def with_lane(
    bills: DataFrame, facilities: DataFrame, is_linehaul: Column
) -> DataFrame:
    """Join each bill to its origin and destination plants on site name and five-digit zip, and add its lane.

    Goods movements use an alternate ID for some plants, which for a destination depends on whether the
    move is line haul. That ID takes precedence so that costs and goods movements join on the same lane.
    """
    original_id = extract_plant_id("dc_name")
    transfer_id = coalesce("sto_transactional_id", original_id)
    origins = facilities.select(
        *alias_columns(
            origin_name="site_name",
            origin_zip_5="zip_5",
            origin_xd_flag="xd_flag",
            origin_plant_name="dc_name",
            origin_id_original=original_id,
            origin_plant_id=transfer_id,
        )
    )
    destinations = facilities.select(
        *alias_columns(
            dest_name="site_name",
            dest_zip_5="zip_5",
            dest_xd_flag="xd_flag",
            dest_source_business="bus_org",
            dest_plant_name="dc_name",
            dest_id_original=original_id,
            dest_transfer_id=transfer_id,
            dest_linehaul_id=coalesce("lh_transactional_id", original_id),
        )
    )
    dest_plant_id = when(is_linehaul, col("dest_linehaul_id")).otherwise(
        col("dest_transfer_id")
    )
    return (
        bills.withColumns(
            {
                "origin_zip_5": substring_before_dash("origin_zip"),
                "dest_zip_5": substring_before_dash("dest_zip"),
            }
        )
        .transform(look_up, origins, ["origin_name", "origin_zip_5"])
        .transform(look_up, destinations, ["dest_name", "dest_zip_5"])
        .withColumns(
            {
                "dest_plant_id": dest_plant_id,
                "ship_lane": lane_name("origin_plant_id", dest_plant_id),
            }
        )
        .drop("origin_zip_5", "dest_zip_5", "dest_transfer_id", "dest_linehaul_id")
    )


def bill_lanes(
    bills: DataFrame, facilities: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return every staged bill with its plants and lane, one row per combination of matching facilities."""
    lane_bills = with_lane(
        bills, facilities, is_linehaul=is_from_feeds(years, family=LINE_HAUL)
    )
    return lane_bills.select(
        "feed",
        "bol",
        "origin_name",
        "origin_zip",
        "dest_name",
        "dest_zip",
        *LANE_COLUMNS,
    )


def classify_and_assign_lanes(
    bills: DataFrame, facilities: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Classify the eligible bills of all feeds and assign their lanes in one pass. Supports streaming DataFrames."""
    classified = feeds.classify_bills(bills.where(feeds.is_eligible(years)), years)
    return with_lane(classified, facilities, is_linehaul=col("mode_group") == LINE_HAUL)


def sto_activity(lane_bills: DataFrame) -> DataFrame:
    """Return stock-transfer activity, deduplicated on all output columns regardless of invoice."""
    return deduplicate_wide_rows(
        lane_bills.where(is_in_family(STOCK_TRANSFER)).select(*STO_ACTIVITY_COLUMNS)
    )


def linehaul_activity(lane_bills: DataFrame) -> DataFrame:
    """Return line-haul activity, keeping duplicate bills."""
    return lane_bills.where(is_in_family(LINE_HAUL)).select(*LINEHAUL_ACTIVITY_COLUMNS)


def expenses(linehaul: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union the expense rows of both activity tables, filling missing columns with null."""
    return linehaul.unionByName(transfers, allowMissingColumns=True).where(
        col("mode_group").isNotNull()
    )


def select_expenses(lane_bills: DataFrame) -> DataFrame:
    """Compute ``expenses`` directly from ``classify_and_assign_lanes`` output when the activity tables are not stored."""
    return expenses(linehaul_activity(lane_bills), sto_activity(lane_bills))


def is_completed_move() -> Column:
    """Return whether the move was not cancelled. A cancelled move may still have been paid for."""
    return ~mentions("bol", "cancel")


def is_truckload() -> Column:
    return col("carrier_mode").isin(*feeds.TRUCKLOAD_MODES)


def is_interplant_move() -> Column:
    """Return whether the origin and destination are known, distinct plants."""
    origin = col("origin_plant_id")
    destination = col("dest_plant_id")
    return (origin != "") & (destination != "") & (origin != destination)
