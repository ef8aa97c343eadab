"""Data quality audits for the report sources: duplicates and missing, invalid or misspelt values."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import (
    activity,
    addresses,
    bill_matching,
    billing,
    compliance,
    costing_gaps,
    fanout,
    loads,
    spelling,
    tracking,
)
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.plans.costing.queries import (
    build_lane_bills,
    weekly_lane_costs,
    weekly_lane_volume,
)
from laneledger.sources.tables import Source, open_tables


def master_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return loads with join fan-out in the shipment master, the sources causing it, and the overstated spend."""
    return fanout.fanout_audit(open_tables(spark, source))


def date_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Find loads with missing or invalid planned or reported dates."""
    tables = open_tables(spark, source)
    headers = loads.load_headers(tables.loads, tables.fiscal_days)
    return compliance.date_compliance(
        headers, tracking.aggregate_milestones(tables.status_events)
    )


def location_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Find loads whose shipper or consignee address is missing, ambiguous or malformed."""
    tables = open_tables(spark, source)
    endpoints = addresses.load_endpoints(tables.load_addresses)
    return compliance.location_compliance(tables.loads, endpoints, tables.state_regions)


def accrual_invoice_match(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Match accruals to subsequently received bills and identify stale flags."""
    return billing.accrual_invoice_match(
        open_tables(spark, source).freight_bills, years
    )


def duplicate_bills(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return moves billed more than once for the same amount, with the potential overpayment."""
    return billing.duplicate_bills(open_tables(spark, source).freight_bills, years)


def settlement_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile transport system settlements against the finance extracts by invoice."""
    tables = open_tables(spark, source)
    return billing.settlement_reconciliation(tables.price_charges, tables.freight_bills)


def spend_bridge(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Reconcile each feed's rows and spend from staging to lane assignment, showing drops and fan-out per step."""
    tables = open_tables(spark, source)
    lane_bills = build_lane_bills(tables, years)
    linehaul = activity.linehaul_activity(lane_bills)
    transfers = activity.sto_activity(lane_bills)
    return billing.spend_bridge(tables.freight_bills, linehaul, transfers, years)


def unmatched_site_suggestions(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest facility name by edit distance for each unmatched site name on the bills."""
    tables = open_tables(spark, source)
    return spelling.unmatched_site_suggestions(
        tables.freight_bills, tables.facilities, max_edits
    )


def invoice_total_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices whose stated total differs from the sum of their charge lines."""
    return billing.invoice_total_audit(open_tables(spark, source).price_charges)


def ambiguous_facilities(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return duplicate sites in the facilities table and the activity spend added by the resulting join fan-out."""
    tables = open_tables(spark, source)
    return costing_gaps.ambiguous_facilities(
        tables.freight_bills, tables.facilities, years
    )


def mislabelled_periods(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Find spend whose fiscal month label conflicts with its week, which breaks the join to its volume."""
    tables = open_tables(spark, source)
    return costing_gaps.mislabelled_periods(
        activity.select_expenses(build_lane_bills(tables, years)), tables.fiscal_days
    )


def unbilled_goods(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return volume excluded from the waterfalls because its lane and week have no cost, with the likely cause."""
    tables = open_tables(spark, source)
    volume = weekly_lane_volume(spark, tables)
    costs = weekly_lane_costs(spark, tables, years=years)
    return costing_gaps.unbilled_goods(volume, costs, tables.fiscal_days)


def feed_inventory(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return row counts and spend per staged feed, flagging feeds unknown to costing or expected but missing."""
    return billing.feed_inventory(open_tables(spark, source).freight_bills, years)


def bill_load_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match freight bills to loads on BOL, PRO, order and invoice numbers, and report unmatched spend."""
    tables = open_tables(spark, source).require(
        "freight_bills", "loads", "load_references", "price_charges"
    )
    return bill_matching.match_bills(
        tables.freight_bills, tables.loads, tables.load_references, tables.price_charges
    )
