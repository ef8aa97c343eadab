"""Service and spend analyses that count each load once."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import (
    addresses,
    invoices,
    period_close,
    service,
    spend,
    tracking,
)
from laneledger.operators.facts import (
    booking,
    calendar,
    cost,
    ends,
    build_load_facts,
    milestones,
)
from laneledger.sources.tables import Source, open_tables


def carrier_on_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute on-time pickup and delivery performance per carrier and fiscal period."""
    return service.carrier_on_time(
        build_load_facts(open_tables(spark, source), calendar, milestones)
    )


def late_reason_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each carrier's reported reasons for late pickups and late deliveries."""
    tables = open_tables(spark, source)
    return service.late_reason_ranking(
        tracking.late_reasons(tables.status_events), build_load_facts(tables)
    )


def facility_dwell(
    spark: SparkSession, source: Source, *, long_stop_minutes: int = 120
) -> DataFrame:
    """Compute loading and unloading dwell times per site."""
    return service.facility_dwell(
        build_load_facts(open_tables(spark, source), ends, milestones),
        long_stop_minutes,
    )


def transit_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per state lane and mode."""
    return service.transit_percentiles(
        build_load_facts(open_tables(spark, source), ends, milestones)
    )


def loads_in_transit_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count loads in transit per calendar day and mode."""
    tables = open_tables(spark, source)
    return service.loads_in_transit_daily(
        build_load_facts(tables, milestones), tables.fiscal_days
    )


def tracking_gaps(
    spark: SparkSession, source: Source, *, hours: float = 4.0
) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive position pings of a tracked load."""
    tables = open_tables(spark, source)
    return tracking.tracking_gaps(tables.status_events, tables.loads, hours)


def tracked_loads_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct loads with status messages per fiscal week, period and year."""
    tables = open_tables(spark, source)
    return tracking.tracked_loads(tables.status_events, tables.fiscal_days)


def spot_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare spot and contract cost per truckload mile for each state lane and year."""
    return spend.spot_premium(
        build_load_facts(open_tables(spark, source), calendar, ends, cost, booking)
    )


def regional_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up freight spend and charges by reporting region, with division and company totals."""
    tables = open_tables(spark, source)
    return spend.regional_spend_rollup(
        build_load_facts(tables, calendar, ends, cost), tables.state_regions
    )


def coload_candidates(
    spark: SparkSession, source: Source, *, capacity_lb: int = spend.TRAILER_CAPACITY_LB
) -> DataFrame:
    """Find LTL loads with the same origin, destination and ship date that could have shared trailers."""
    return spend.coload_candidates(
        build_load_facts(open_tables(spark, source), ends, milestones, cost),
        capacity_lb,
    )


def freight_period_close(spark: SparkSession, source: Source) -> DataFrame:
    """Compute freight incurred, freight billed and the unbilled balance per cost center, GL account and period."""
    tables = open_tables(spark, source)
    cost_centers = addresses.consignee_cost_centers(
        tables.load_addresses, tables.facilities
    )
    accounts = invoices.load_gl_account(tables.price_charges, tables.freight_bills)
    return period_close.close_periods(
        build_load_facts(tables, calendar, cost),
        cost_centers,
        accounts,
        tables.fiscal_days,
    )
