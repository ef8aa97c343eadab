"""Key-value load references: document numbers, direction and purchase orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    regexp_replace,
    sort_array,
    split,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column, alias_columns
from laneledger.functions.rules import first_matching_label
from laneledger.functions.text import mentions
from laneledger.sources.schemas import LOAD_ID

# Delimiters found in manually entered purchase-order lists.
ORDER_SEPARATOR_PATTERN = "[ /|,]+"

# Line haul, inbound and stock transfer, in order of precedence when matching a BOL number.
DIRECTIONS = ("LH", "IB", "STO")


def parse_direction(bol_number: ColumnOrName) -> Column:
    return first_matching_label(
        {
            direction: as_column(bol_number).contains(direction)
            for direction in DIRECTIONS
        }
    )


def _reference_value(reference_type: str) -> Column:
    return when(col("reference_type") == reference_type, col("reference_info"))


def reference_pivot(references: DataFrame) -> DataFrame:
    """Pivot to one row per load, with the maximum value of each reference type and a delimited list of all orders.

    That list is the only value collected per load, and only if ``po_number`` is selected. Use ``po_explode``
    for one row per order.
    """
    bol = _reference_value("BOL")
    orders = _reference_value("PO Number")
    normalized_orders = collect_list(
        regexp_replace(orders, ORDER_SEPARATOR_PATTERN, ",")
    )
    return (
        references.where(col("ref_level") == "load")
        .groupBy(LOAD_ID)
        .agg(
            *alias_columns(
                bol_number=F.max(bol),
                pro_number=F.max(_reference_value("PRO")),
                po_number=array_join(sort_array(normalized_orders), ", "),
                sap_bol_number=F.max(_reference_value("SAP BOL")),
                shipment_number=F.max(_reference_value("Shipment Number")),
                order_number=F.max(_reference_value("Order Number")),
                load_number=F.max(_reference_value("Load Number")),
                spot_used=F.max(_reference_value("Spot Quote Carrier")),
                overflow=when(bool_or(mentions(orders, "overflow")), "true"),
                direction=F.max(parse_direction(bol)),
            )
        )
    )


def get_load_directions(references: DataFrame) -> DataFrame:
    """Return the ``direction`` of each load that has a BOL reference."""
    return reference_pivot(references.where(col("reference_type") == "BOL")).select(
        LOAD_ID, "direction"
    )


def parse_order_lists(references: DataFrame) -> DataFrame:
    """Split each manually entered, shipment-level purchase-order list into an ``orders`` array, one row per list."""
    po_references = references.where(
        (col("ref_level") == "shipment") & (col("reference_type") == "PO Number")
    )
    orders = array_remove(split("reference_info", ORDER_SEPARATOR_PATTERN), "")
    return po_references.select(LOAD_ID, orders.alias("orders"))


def explode_load_orders(references: DataFrame) -> DataFrame:
    """Return one row per occurrence of a purchase order on a load."""
    return parse_order_lists(references).select(
        LOAD_ID, explode("orders").alias("po_number")
    )


def po_explode(references: DataFrame) -> DataFrame:
    """Count occurrences per load and purchase order, and flag each load's maximum order number."""
    join_keys = [LOAD_ID, "po_number"]
    order_counts = (
        explode_load_orders(references)
        .groupBy(*join_keys)
        .agg(count("*").alias("mentions"))
    )
    max_order_per_load = (
        parse_order_lists(references)
        .groupBy(LOAD_ID)
        .agg(
            *alias_columns(po_number=F.max(array_max("orders")), is_greatest=lit(True))
        )
    )
    # Join on load and order to avoid skew: a window per load would put all its orders in one partition.
    return order_counts.join(max_order_per_load, join_keys, "left").fillna(
        {"is_greatest": False}
    )
