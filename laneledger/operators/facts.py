"""Load facts: exactly one row per load, so that analyses count each load and invoice once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import positive_ratio, parse_number
from laneledger.functions.text import is_truthy
from laneledger.functions.times import read_date
from laneledger.operators import addresses, invoices, loads, references, tracking
from laneledger.operators.calendar import with_fiscal_day
from laneledger.operators.joins import left_join_all
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.tables import Tables

CHARGE_COLUMNS = ("line_haul_charges", "fuel_charges", "accessorial_charges")

FACT_COLUMNS = (
    LOAD_ID,
    "master_bol_status",
    "report_dt",
    "fiscal_year",
    "fiscal_period",
    "scac",
    "carrier_mode",
    "distance_miles",
    "total_weight",
    "origin_location_code",
    "origin_state",
    "dest_location_code",
    "dest_state",
    "bol_number",
    "direction",
    "is_spot",
    "total_invoice_amount",
    "settlement_amount",
    *CHARGE_COLUMNS,
    "yard_pull_charge",
    *tracking.MILESTONES,
    "actual_delivery",
    "transit_hrs",
    "cost_per_pound",
    "pounds_per_mile",
)

Part = Callable[[DataFrame, Tables], DataFrame]


def calendar(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add the fiscal columns for the load's report date."""
    return with_fiscal_day(facts, tables.fiscal_days, "report_dt")


def ends(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add the location code and state of one origin and one destination per load."""
    return left_join_all(facts, addresses.select_origin_and_dest(tables.load_addresses))


def booking(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add the BOL number, direction and spot market flag."""
    booking_references = tables.load_references.where(
        col("reference_type").isin("BOL", "Spot Quote Carrier")
    )
    bookings = references.reference_pivot(booking_references).select(
        LOAD_ID, "bol_number", "direction", "spot_used"
    )
    return left_join_all(facts, bookings).withColumn("is_spot", is_truthy("spot_used"))


def cost(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add the latest invoice, its charges and the cost per pound."""
    facts_with_invoice = left_join_all(
        facts, invoices.latest_invoice(tables.price_charges)
    )
    return facts_with_invoice.withColumn(
        "cost_per_pound", positive_ratio("total_invoice_amount", "total_weight")
    )


def milestones(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add the appointment, pickup and delivery times and the transit hours."""
    return left_join_all(facts, tracking.aggregate_milestones(tables.status_events))


def build_load_facts(tables: Tables, *enrichments: Part) -> DataFrame:
    """Select each load's status, report date, primary carrier and weight, then apply the given enrichments.

    Callers pass only the enrichments they need, so unused source tables are never read.
    """
    facts = tables.loads.select(
        LOAD_ID,
        "master_bol_status",
        *alias_columns(
            report_dt=read_date("drop_earliest"),
            scac=loads.primary_carrier_field("scac"),
            carrier_mode=loads.primary_carrier_field("carrier_mode"),
            distance_miles=parse_number(loads.primary_carrier_field("distance")),
            total_weight=loads.total_weight(),
        ),
    )
    for enrich in enrichments:
        facts = enrich(facts, tables)
    return facts


def load_facts(tables: Tables) -> DataFrame:
    """Build the full fact table: one row per load, with all enrichments applied."""
    facts = build_load_facts(tables, calendar, ends, booking, cost, milestones)
    pounds_per_mile = positive_ratio("total_weight", "distance_miles")
    return facts.withColumn("pounds_per_mile", pounds_per_mile).select(*FACT_COLUMNS)
