"""Queries for the shipment master and its component datasets."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import (
    addresses,
    facts,
    invoices,
    loads,
    master,
    references,
    tracking,
)
from laneledger.sources.csv_files import read_state_regions
from laneledger.sources.store import Store, register_view
from laneledger.sources.tables import Source, open_tables


def shipment_master(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the shipment master's core columns and register all 103 as the ``shipment_master`` view.

    If ``output_dir`` is set, the table is written there first and the view reads the stored data.
    """
    master_df = master.shipment_master(open_tables(spark, source))
    if output_dir:
        return master.select_core_columns(
            Store(spark, output_dir).publish("shipment_master", master_df)
        )
    return master.select_core_columns(register_view(master_df, "shipment_master"))


def load_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per load with its carrier, origin, destination, cost and timestamps."""
    return facts.load_facts(open_tables(spark, source))


def load_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each load with parsed timestamps and the fiscal week of its report date."""
    tables = open_tables(spark, source)
    return loads.load_headers(tables.loads, tables.fiscal_days)


def shipment_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each load's shipments with their four weights parsed as numbers."""
    return loads.shipment_weights(open_tables(spark, source).loads)


def responsible_carriers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each load's responsible carriers with their service days and miles."""
    return loads.responsible_carriers(open_tables(spark, source).loads)


def package_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the package count, weight and size for each load."""
    return loads.package_summary(open_tables(spark, source).loads)


def latest_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest activity for each load."""
    return loads.latest_activity(open_tables(spark, source).loads)


def load_endpoints(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipper and consignee addresses with signed coordinates in degrees."""
    return addresses.load_endpoints(open_tables(spark, source).load_addresses)


def truckload_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plant, market and business at the origin and destination of truckload shipments."""
    tables = open_tables(spark, source)
    return addresses.truckload_plants(
        tables.loads, tables.load_addresses, tables.facilities
    )


def consignee_regions(
    spark: SparkSession, source: Source, *, regions_csv: str | None = None
) -> DataFrame:
    """Return the reporting region and division for each load's destination states.

    ``regions_csv`` is the path of a CSV file that overrides the ``state_regions`` table.
    """
    tables = open_tables(spark, source)
    regions_df = (
        read_state_regions(spark, regions_csv) if regions_csv else tables.state_regions
    )
    return addresses.consignee_regions(tables.load_addresses, regions_df)


def consignee_cost_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting distribution centers and cost centers that each load is delivered to."""
    tables = open_tables(spark, source)
    return addresses.consignee_cost_centers(tables.load_addresses, tables.facilities)


def shipment_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each load's appointment, pickup and delivery times and its transit hours."""
    tables = open_tables(spark, source)
    return tracking.shipment_milestones(tables.status_events, tables.loads)


def late_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the carrier-reported delay reasons for each load's pickup and delivery."""
    return tracking.late_reasons(open_tables(spark, source).status_events)


def invoice_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each invoice into line-haul, fuel, accessorial, discount and deficit charges."""
    return invoices.invoice_charges(open_tables(spark, source).price_charges)


def latest_invoice(
    spark: SparkSession, source: Source, *, undated_first: bool = False
) -> DataFrame:
    """Return the latest invoice for each load, with its charges."""
    return invoices.latest_invoice(
        open_tables(spark, source).price_charges, undated_first
    )


def load_gl_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return the general ledger account that each load's invoices were posted to."""
    tables = open_tables(spark, source)
    return invoices.load_gl_account(tables.price_charges, tables.freight_bills)


def reference_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each load's references into columns, with its purchase orders, overflow flag and direction."""
    return references.reference_pivot(open_tables(spark, source).load_references)


def po_explode(spark: SparkSession, source: Source) -> DataFrame:
    """Explode manually entered purchase order lists into one row per load and order."""
    return references.po_explode(open_tables(spark, source).load_references)
