"""Standard reports and searches computed directly from the source tables.

Reports compute each load's master row count without building the rows, and read only the required sources. Searches
find candidate loads in the relevant source and build the master only for those loads; they return the core columns
and register a view with all columns under the query's name. To run many, publish the master once with ``shipment_reports_run``.

The ``stored_`` queries maintain a master table in ``output_dir``. They incrementally merge any data received since
the last run, then query the table using its indexes and file footers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from laneledger.functions.text import lane_name, mentions, starts_with_ignore_case
from laneledger.loading import master_search
from laneledger.loading.master import CURRENT_MASTER, update_master
from laneledger.operators import addresses, loads, master, references, reports
from laneledger.plans.reports.settings import DEFAULT_SETTINGS
from laneledger.session import materialize
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.store import Store, StoredTable, register_view
from laneledger.sources.tables import Source, Tables, open_tables


def _build_master(spark: SparkSession, source: Source) -> DataFrame:
    return master.shipment_master(open_tables(spark, source))


def _build_preaggregated_master(
    spark: SparkSession,
    source: Source,
    *table_names: str,
    **address_fields: Sequence[str],
) -> DataFrame:
    return master.build_preaggregated_master(
        open_tables(spark, source), *table_names, **address_fields
    )


def _materialize_load_ids(candidates: DataFrame) -> DataFrame:
    return materialize(candidates.select(LOAD_ID).distinct())


def _build_master_for_candidates(tables: Tables, candidates: DataFrame) -> DataFrame:
    return master.build_master_for_loads(tables, _materialize_load_ids(candidates))


def _build_extract(view_name: str, matched_df: DataFrame) -> DataFrame:
    return master.select_core_columns(register_view(matched_df, view_name))


def top_lanes(
    spark: SparkSession,
    source: Source,
    *,
    fiscal_year: int = DEFAULT_SETTINGS.fiscal_year,
    count: int = DEFAULT_SETTINGS.lane_count,
) -> DataFrame:
    """Return the highest-volume state-to-state lanes and modes for a fiscal year."""
    preaggregated_df = _build_preaggregated_master(
        spark, source, "price_charges", origin=["state"], dest=["state"]
    )
    with_lanes_df = preaggregated_df.withColumn(
        "lane_state_to_state", lane_name("origin_state", "dest_state")
    )
    return reports.top_lanes(with_lanes_df, fiscal_year, count)


def carrier_performance(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_SETTINGS.calendar_year
) -> DataFrame:
    """Return each carrier's shipment count, cost per pound, service days and spend for a calendar year."""
    return reports.carrier_performance(
        _build_preaggregated_master(spark, source, "price_charges"), year
    )


def monthly_spend(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_SETTINGS.calendar_year
) -> DataFrame:
    """Aggregate shipments, spend and weight by creation month for a calendar year."""
    return reports.monthly_spend(
        _build_preaggregated_master(spark, source, "price_charges"), year
    )


def spot_usage(
    spark: SparkSession, source: Source, *, since: str = DEFAULT_SETTINGS.spot_since
) -> DataFrame:
    """Report spot market usage and cost for delivered inbound truckloads."""
    return reports.spot_usage(
        _build_preaggregated_master(spark, source, "load_references", "price_charges"),
        since,
    )


def origin_monthly_shipments(
    spark: SparkSession,
    source: Source,
    *,
    cities: Sequence[str] = DEFAULT_SETTINGS.origin_cities,
) -> DataFrame:
    """Count monthly shipments per shipper in the given origin cities."""
    tables = open_tables(spark, source)
    endpoints = addresses.load_endpoints(tables.load_addresses)
    matching_origins = endpoints.where(
        addresses.is_endpoint("origin") & mentions("city", *cities)
    )
    preaggregated_df = _build_preaggregated_master(
        spark,
        master.prefilter_sources(tables, _materialize_load_ids(matching_origins)),
        origin=["city", "site_name"],
    )
    return reports.origin_monthly_shipments(preaggregated_df, cities)


def linehaul_yearly_shipments(
    spark: SparkSession,
    source: Source,
    *,
    mode: str | None = DEFAULT_SETTINGS.linehaul_mode,
) -> DataFrame:
    """Count line-haul shipments by year and origin state for one mode; the default selects those with a null mode."""
    tables = open_tables(spark, source)
    carriers = tables.loads.select(
        LOAD_ID, inline_outer(loads.filter_responsible_carriers())
    )
    matching_load_ids = _materialize_load_ids(
        carriers.where(col("carrier_mode").eqNullSafe(mode))
    )
    preaggregated_df = _build_preaggregated_master(
        spark,
        master.prefilter_sources(tables, matching_load_ids),
        "load_references",
        origin=["state"],
    )
    return reports.linehaul_yearly_shipments(preaggregated_df, mode)


def lane_type_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct loads by origin and destination type, mode, status and owner."""
    return reports.lane_type_loads(
        _build_preaggregated_master(
            spark, source, origin=["addr_type"], dest=["addr_type"]
        )
    )


def master_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the master's freshness, size and count of rows with an order number."""
    return reports.master_freshness(
        _build_preaggregated_master(spark, source, "load_references")
    )


def dc_pair_extract(
    spark: SparkSession,
    source: Source,
    *,
    fiscal_year: int = DEFAULT_SETTINGS.fiscal_year,
    prefix: str = DEFAULT_SETTINGS.plant_pair_prefix,
) -> DataFrame:
    """Return a fiscal year's truckload shipments whose ``origin-destination`` plant pair starts with ``prefix``."""
    tables = open_tables(spark, source)
    plants = addresses.truckload_plants(
        tables.loads, tables.load_addresses, tables.facilities
    )
    matching_origins = plants.where(
        addresses.is_endpoint("origin")
        & starts_with_ignore_case("plant_id", prefix.partition("-")[0])
    )
    return _build_extract(
        "dc_pair_extract",
        reports.dc_pair_extract(
            _build_master_for_candidates(tables, matching_origins), fiscal_year, prefix
        ),
    )


def direction_extract(
    spark: SparkSession,
    source: Source,
    *,
    directions: Sequence[str] = DEFAULT_SETTINGS.directions,
) -> DataFrame:
    """Return all shipments in the given directions (line haul and stock transfer by default)."""
    return _build_extract(
        "direction_extract",
        reports.direction_extract(_build_master(spark, source), directions),
    )


def bol_number_search(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = DEFAULT_SETTINGS.bol_pattern,
    wildcards: Sequence[str] = DEFAULT_SETTINGS.bol_wildcards,
) -> DataFrame:
    """Return shipments whose BOL number matches a regex (e.g. pipe-separated numbers) or a wildcard pattern."""
    tables = open_tables(spark, source)
    search = partial(reports.bol_number_search, listed=pattern, wildcards=wildcards)
    candidates = search(references.reference_pivot(tables.load_references))
    return _build_extract(
        "bol_number_search", search(_build_master_for_candidates(tables, candidates))
    )


def reference_search(
    spark: SparkSession,
    source: Source,
    *,
    fragment: str = DEFAULT_SETTINGS.reference_fragment,
) -> DataFrame:
    """Return shipments whose PRO, PO, SAP BOL or order number contains ``fragment``."""
    tables = open_tables(spark, source)
    search = partial(
        reports.fragment_search, columns=reports.REFERENCE_NUMBER_COLUMNS, text=fragment
    )
    candidates = search(references.reference_pivot(tables.load_references))
    return _build_extract(
        "reference_search", search(_build_master_for_candidates(tables, candidates))
    )


def origin_search(
    spark: SparkSession, source: Source, *, fragment: str = "paper"
) -> DataFrame:
    """Return shipment and lane details for shippers whose location code, name or ZIP code contains ``fragment``."""
    tables = open_tables(spark, source)
    search = partial(
        reports.fragment_search, columns=reports.ORIGIN_ID_COLUMNS, text=fragment
    )
    candidates = search(
        master.select_endpoint_addresses(
            addresses.load_endpoints(tables.load_addresses), "origin"
        )
    )
    return register_view(
        search(_build_master_for_candidates(tables, candidates)), "origin_search"
    ).select(
        LOAD_ID,
        "shipment_id",
        "bol_number",
        *reports.ORIGIN_ID_COLUMNS,
        "lane_description",
        "master_bol_status",
        "load_owner",
    )


def load_lookup(
    spark: SparkSession, source: Source, *, load_id: str = DEFAULT_SETTINGS.load_id
) -> DataFrame:
    """Return all shipment master rows for a single load."""
    tables = open_tables(spark, source)
    search = partial(reports.load_lookup, load_id=load_id)
    filtered_tables = tables.replace(
        **{name: search(getattr(tables, name)) for name in master.PER_LOAD_SOURCES}
    )
    return _build_extract(
        "load_lookup",
        _build_master_for_candidates(filtered_tables, filtered_tables.loads),
    )


def _refresh_stored_master(
    spark: SparkSession, source: Source, output_dir: str | None
) -> StoredTable:
    master_table = Store(spark, output_dir).table(CURRENT_MASTER)
    update_master(master_table, open_tables(spark, source))
    return master_table


def stored_load_lookup(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    load_id: str = DEFAULT_SETTINGS.load_id,
) -> DataFrame:
    """Run ``load_lookup`` on the stored master, reading only the row group containing the load."""
    matched_df = master_search.find_load(
        _refresh_stored_master(spark, source, output_dir), load_id
    )
    return _build_extract("stored_load_lookup", matched_df.drop("change_kind"))


def stored_reference_search(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    fragment: str = DEFAULT_SETTINGS.reference_fragment,
) -> DataFrame:
    """Run ``reference_search`` on the stored master using its trigram index."""
    matched_df = master_search.find_references(
        _refresh_stored_master(spark, source, output_dir), fragment
    )
    return _build_extract("stored_reference_search", matched_df.drop("change_kind"))


def stored_bol_number_search(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pattern: str = DEFAULT_SETTINGS.bol_pattern,
    wildcards: Sequence[str] = DEFAULT_SETTINGS.bol_wildcards,
) -> DataFrame:
    """Run ``bol_number_search`` on the stored master using its trigram index."""
    matched_df = master_search.find_bol_numbers(
        _refresh_stored_master(spark, source, output_dir), pattern, wildcards
    )
    return _build_extract("stored_bol_number_search", matched_df.drop("change_kind"))


def stored_master_freshness(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute ``master_freshness`` for the stored master from its file footers."""
    return master_search.get_master_freshness(
        _refresh_stored_master(spark, source, output_dir)
    )
