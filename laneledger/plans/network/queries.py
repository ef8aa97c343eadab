"""Graph queries: hub ranking, relay routing, linked loads and vendor entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laneledger.operators import (
    activity,
    addresses,
    facts,
    network,
    references,
    vendors,
)
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.sources.tables import Source, open_tables


def hub_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score sites by direct and indirect inbound freight flow using PageRank."""
    return network.hub_rank(
        facts.build_load_facts(open_tables(spark, source), facts.ends),
        damping,
        iterations,
    )


def cheapest_relay_routes(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Find the lowest-cost trailer route between each pair of plants over existing lanes."""
    tables = open_tables(spark, source)
    lane_bills = activity.classify_and_assign_lanes(
        tables.freight_bills, tables.facilities, years
    )
    return network.cheapest_relay_routes(activity.select_expenses(lane_bills))


def po_linked_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of loads linked by shared purchase orders."""
    return network.po_linked_loads(
        references.explode_load_orders(open_tables(spark, source).load_references)
    )


def vendor_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each inbound load's vendors to a canonical name and code across spellings, codes and sites."""
    tables = open_tables(spark, source)
    inbound_loads = references.get_load_directions(tables.load_references).where(
        col("direction") == "IB"
    )
    return vendors.resolve_vendors(
        addresses.load_endpoints(tables.load_addresses), inbound_loads
    )


def vendor_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate loads, weight, spend and late deliveries by year for each vendor's inbound lanes to receiving sites."""
    tables = open_tables(spark, source)
    load_facts = facts.build_load_facts(
        tables, facts.calendar, facts.ends, facts.booking, facts.cost, facts.milestones
    )
    return vendors.vendor_lanes(vendor_resolution(spark, tables), load_facts)
