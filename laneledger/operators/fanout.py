"""Audit join fan-out in the shipment master and the resulting overstatement of spend in reports."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, col, count_if, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.operators import invoices, loads, tracking
from laneledger.operators.address_parts import (
    build_address_parts,
    at_least_one,
    combination_count,
    count_address_parts,
)
from laneledger.operators.joins import left_join_all
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.tables import Tables

LOAD_COUNT_COLUMNS = ("shipment_rows", "carrier_rows")
PLANT_COUNT_COLUMNS = ("origin_plant_rows", "dest_plant_rows")
REASON_COUNT_COLUMNS = ("pickup_reason_rows", "delivery_reason_rows")
SOURCE_COUNT_COLUMNS = (
    *LOAD_COUNT_COLUMNS,
    "shipper_rows",
    "consignee_rows",
    *PLANT_COUNT_COLUMNS,
    "region_rows",
    "cost_center_rows",
    *REASON_COUNT_COLUMNS,
)


def fanout_audit(tables: Tables) -> DataFrame:
    """Find loads with multiple master rows, with their row count per source and overstated spend.

    Row counts are computed without building the master, so the audit runs even where it would be very large.
    Each is the product of the source row counts, excluding address pairs where neither address has a state.
    """
    load_columns = alias_columns(
        shipment_rows=array_size(array_compact("shipments")),
        carrier_rows=array_size(loads.filter_responsible_carriers()),
        by_truckload=loads.has_truckload_carrier(),
    )
    reason_counts = [
        count_if(col("stage") == stage).alias(f"{stage}_reason_rows")
        for stage in tracking.LATE_STAGE_CODES
    ]
    source_counts = left_join_all(
        tables.loads.select(LOAD_ID, *load_columns).join(
            count_address_parts(build_address_parts(tables, {}), tables.facilities),
            LOAD_ID,
        ),
        tracking.late_reasons(tables.status_events)
        .groupBy(LOAD_ID)
        .agg(*reason_counts),
        invoices.latest_invoice(tables.price_charges),
    )
    master_rows = col("master_rows")
    non_address_factors = [
        at_least_one(name).cast("long")
        for name in LOAD_COUNT_COLUMNS + REASON_COUNT_COLUMNS
    ]
    return (
        source_counts.withColumn(
            "master_rows", combination_count() * math.prod(non_address_factors)
        )
        .where(master_rows > 1)
        .withColumns(
            {name: when(col("by_truckload"), col(name)) for name in PLANT_COUNT_COLUMNS}
        )
        .select(
            LOAD_ID,
            master_rows,
            *(
                coalesce_zero(name).cast("long").alias(name)
                for name in SOURCE_COUNT_COLUMNS
            ),
            (col("total_invoice_amount") * (master_rows - 1)).alias(
                "overstated_amount"
            ),
        )
    )
