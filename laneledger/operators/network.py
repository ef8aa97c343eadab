"""Graph analysis of the freight network: hub ranking, relay routes and loads linked by purchase orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import rounded_quotient
from laneledger.functions.text import regex_full_match
from laneledger.operators import graph
from laneledger.operators.activity import is_interplant_move, is_truckload
from laneledger.operators.joins import left_join_all, skew_join_aggregate
from laneledger.session import checkpoint
from laneledger.sources.schemas import LOAD_ID

# Distinguishes order numbers from free text entered in the same field.
ORDER_NUMBER_PATTERN = "[0-9]{6,}"


def hub_rank(
    facts: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each site's inbound and outbound load counts and its PageRank, weighted by load count."""
    edges = (
        facts.where(col("origin_location_code") != col("dest_location_code"))
        .groupBy(
            *alias_columns(source="origin_location_code", target="dest_location_code")
        )
        .agg(count("*").alias("weight"))
    )
    return graph.compute_pagerank(edges, damping, iterations).select(
        *alias_columns(
            location_code="node",
            loads_in="weight_in",
            loads_out="weight_out",
            score="score",
        )
    )


def cheapest_relay_routes(expenses: DataFrame) -> DataFrame:
    """Find the cheapest route between each pair of plants over existing truckload lanes.

    A leg's cost is its mean settlement total. ``direct_cost`` is null if no lane directly connects the two plants.
    """
    amount = col("settlement_total")
    legs = (
        expenses.where(is_truckload() & (amount > 0) & is_interplant_move())
        .groupBy(*alias_columns(source="origin_plant_id", target="dest_plant_id"))
        .agg(
            rounded_quotient(F.sum(amount), count("*"), 2)
            .cast("decimal(18,2)")
            .alias("cost")
        )
    )
    column_mapping = {
        "source": "origin_plant_id",
        "target": "dest_plant_id",
        "cost": "best_cost",
    }
    return graph.all_pairs_shortest_paths(legs).withColumnsRenamed(column_mapping)


def po_linked_loads(load_orders: DataFrame) -> DataFrame:
    """Assign each load with an order number to its connected component of loads linked by shared orders."""
    edges = checkpoint(
        load_orders.where(regex_full_match("po_number", ORDER_NUMBER_PATTERN))
        .select(LOAD_ID, "po_number")
        .distinct()
    )
    components = graph.group_by_shared_tags(edges, LOAD_ID, "po_number")
    # An order belongs to exactly one component, so assigning it to its minimum load id counts it once.
    min_load_per_order = edges.groupBy("po_number").agg(F.min(LOAD_ID).alias(LOAD_ID))
    order_counts = min_load_per_order.groupBy(LOAD_ID).agg(count("*").alias("orders"))
    loads = left_join_all(edges.select(LOAD_ID).distinct(), components, order_counts)
    members = checkpoint(loads.withColumn("component", coalesce("component", LOAD_ID)))
    component_stats = members.groupBy("component").agg(
        *alias_columns(
            group_id=F.min(LOAD_ID),
            group_loads=count("*"),
            group_orders=F.sum("orders"),
        )
    )
    return skew_join_aggregate(members, component_stats, ["component"]).select(
        LOAD_ID, "group_id", "group_loads", "group_orders"
    )
