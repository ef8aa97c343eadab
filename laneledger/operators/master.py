"""The shipment master: a wide, denormalised table of all load data in the transport tables.

A load has one row for each combination of its shipments, responsible carriers, addresses, plants,
regions, cost centres and late reasons. This grain suits searches and extracts, but sums over the master
count a multi-row load several times. ``fanout.fanout_audit`` reports the fan-out, and ``facts.load_facts`` has
exactly one row per load.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    col,
    collect_set,
    concat,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero, positive_ratio
from laneledger.functions.text import lane_name
from laneledger.operators import (
    address_parts,
    addresses,
    invoices,
    loads,
    references,
    tracking,
)
from laneledger.operators.address_parts import at_least_one
from laneledger.operators.addresses import ENDPOINT_ROLES, is_endpoint
from laneledger.operators.calendar import with_fiscal_day
from laneledger.operators.grouping import spread
from laneledger.operators.joins import (
    left_join_all,
    is_broadcastable,
    look_up,
    prefilter_by_keys,
    build_key_prefilter,
)
from laneledger.session import materialize
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.store import VERSION_COLUMN
from laneledger.sources.tables import Tables

PER_LOAD_SOURCES = (
    "loads",
    "load_addresses",
    "load_references",
    "status_events",
    "price_charges",
)
MASTER_SOURCES = (
    *PER_LOAD_SOURCES,
    "freight_bills",
    "fiscal_days",
    "facilities",
    "state_regions",
)

ENDPOINT_COLUMNS = (
    "location_code",
    "plant_id",
    "xd_flag",
    "bus_org",
    "site_name",
    "address_1",
    "city",
    "state",
    "zip",
    "country",
    "latitude",
    "longitude",
    "addr_type",
)

# The columns returned by searches and extracts.
CORE_COLUMNS = (
    LOAD_ID,
    "shipment_id",
    "bol_number",
    "pro_number",
    "po_number",
    "sap_bol_number",
    "order_number",
    "spot_used",
    "direction",
    "shipment_created_date",
    "drop_latest",
    "origin_plant_id",
    "origin_site_name",
    "origin_city",
    "origin_state",
    "origin_addr_type",
    "dest_plant_id",
    "dest_site_name",
    "dest_city",
    "dest_state",
    "dest_addr_type",
    "lane_state_to_state",
    "lane_description",
    "rp_region",
    "carrier_name",
    "scac",
    "carrier_mode",
    "service_days",
    "distance_miles",
    "master_bol_status",
    "latest_activity_type",
    "latest_activity_status",
    "actual_weight",
    "package_count",
    "total_package_weight",
    "invoice_number",
    "invoice_date",
    "total_invoice_amount",
    "settlement_amount",
    "line_haul_charges",
    "fuel_charges",
    "accessorial_charges",
    "gl_acc",
    "cost_per_mile",
    "load_owner",
    "transit_hrs",
    "pickup_appt",
    "actual_shipped",
    "delivery_appt",
    "actual_delivery",
    "reporting_cc",
    "reporting_dc",
    "p_late_reason",
    "d_late_reason",
    "fiscal_year",
    "fiscal_period",
    "last_updated",
)

# The additional columns in the published master.
DETAIL_COLUMNS = (
    *(
        f"{endpoint}_{name}"
        for endpoint in ENDPOINT_ROLES
        for name in ENDPOINT_COLUMNS
        if f"{endpoint}_{name}" not in CORE_COLUMNS
    ),
    "pickup_earliest",
    "pickup_latest",
    "drop_earliest",
    "drop_arrived",
    "delivery_complete",
    "shipment_type",
    "planned_weight",
    "ordered_weight",
    "delivered_weight",
    "total_cubic_inches",
    "invoice_queue",
    "invoice_weight",
    "discount",
    "deficit",
    "yard_pull_charge",
    "extract_date",
    "shipment_number",
    "load_number",
    "overflow",
    "service_level",
    "mc_number",
    "us_dot",
    "rp_div",
    "report_dt",
    "fiscal_week",
    "handling_units",
    "created_by",
    "comments",
    "pod_received",
    "proof_of_pickup",
)

MASTER_COLUMNS = (*CORE_COLUMNS, *DETAIL_COLUMNS)

ADDRESS_FIELDS = tuple(
    name for name in ENDPOINT_COLUMNS if name not in addresses.PLANT_DEFAULTS
)

# Maps each late reason column to its stage.
LATE_REASON_STAGES = {"p_late_reason": "pickup", "d_late_reason": "delivery"}

# The master's milestone columns, and the milestone derived from the same messages as each late reason.
MILESTONE_COLUMNS = tuple(
    name for name in tracking.MILESTONES if name in MASTER_COLUMNS
)
REASON_TIME_COLUMNS = {
    "p_late_reason": "actual_shipped",
    "d_late_reason": "drop_arrived",
}

# Builders that reduce a source to one row per load, so joining their output causes no fan-out.
PER_LOAD_BUILDERS = {
    "load_references": references.reference_pivot,
    "price_charges": invoices.latest_invoice,
}


def shipment_master(tables: Tables, *, count_first: bool = False) -> DataFrame:
    """Build the full master for loads with an origin or destination state, by default as one lazy plan at any size.

    :param count_first: eagerly count each load's addresses in a separate job. Only skewed loads are then salted,
        which saves several shuffles for all other loads. The result is the same.
    """
    tables.require(*MASTER_SOURCES)
    if not count_first:
        return _build_master_rows(tables, few_addresses=False)
    skewed_loads = materialize(address_parts.find_skewed_loads(tables.load_addresses))
    if skewed_loads.isEmpty():
        return _build_master_rows(tables, few_addresses=True)
    # A load without addresses produces no rows, so dropping its addresses is enough to exclude it.
    unskewed_tables = tables.replace(
        load_addresses=look_up(
            tables.load_addresses, skewed_loads, LOAD_ID, "left_anti"
        )
    )
    return _build_master_rows(unskewed_tables, few_addresses=True).union(
        build_master_for_loads(tables, skewed_loads)
    )


def _build_master_rows(tables: Tables, few_addresses: bool) -> DataFrame:
    enriched_loads = tables.loads.withColumns(
        {
            "packages": loads.parse_valid_packages(),
            "activity": loads.latest_activity_expr(),
        }
    )
    enriched_loads = enriched_loads.select(
        "*", "activity.*", *alias_columns(**loads.package_totals(col("packages")))
    )
    join_inputs = {
        "load": _build_load_rows(enriched_loads, tables),
        **{
            source: builder(getattr(tables, source))
            for source, builder in PER_LOAD_BUILDERS.items()
        },
        "messages": _build_message_rows(tables.status_events),
        "account": invoices.load_gl_account(tables.price_charges, tables.freight_bills),
    }

    field_paths = {name: f"region.{name}" for name in addresses.REGION_DEFAULTS}
    field_paths |= {
        name: f"cost_center.{name}" for name in ("reporting_cc", "reporting_dc")
    }
    for endpoint in ENDPOINT_ROLES:
        field_paths |= {
            f"{endpoint}_{name}": f"{endpoint}.{name}" for name in ADDRESS_FIELDS
        }
        field_paths |= {
            f"{endpoint}_{name}": f"{endpoint}_site.{name}"
            for name in addresses.PLANT_DEFAULTS
        }
    if few_addresses:
        # Every join copies the row. Pack each input into a struct so it is copied whole, not column by column.
        for struct_name, input_df in join_inputs.items():
            struct_columns = [
                name
                for name in input_df.columns
                if name in MASTER_COLUMNS and name != LOAD_ID
            ]
            field_paths |= {name: f"{struct_name}.{name}" for name in struct_columns}
            join_inputs[struct_name] = input_df.withColumn(
                struct_name, struct(*struct_columns)
            ).drop(*struct_columns)
        df = address_parts.join_addresses_unsalted(
            left_join_all(*join_inputs.values()), tables, ADDRESS_FIELDS
        )
    else:
        df = address_parts.join_addresses(
            left_join_all(*join_inputs.values()), tables, ADDRESS_FIELDS
        )

    origin, destination = (
        concat(f"{endpoint}.city", lit(", "), f"{endpoint}.state")
        for endpoint in ENDPOINT_ROLES
    )
    amount, miles = (
        field_paths.get(name, name)
        for name in ("total_invoice_amount", "distance_miles")
    )
    derived_columns = {
        "lane_state_to_state": lane_name("origin.state", "dest.state"),
        "lane_description": concat(origin, lit(" to "), destination),
        "cost_per_mile": positive_ratio(amount, miles),
    }
    df = df.withColumns(derived_columns)
    return df.selectExpr(
        *(
            f"{field_paths[name]} AS {name}" if name in field_paths else name
            for name in MASTER_COLUMNS
        )
    )


def build_preaggregated_master(
    tables: Tables, *sources: str, **fields: Sequence[str]
) -> DataFrame:
    """Build a pre-aggregated master for aggregate reports, where each row represents ``master_rows`` master rows.

    Plants, regions, cost centres and late reasons are counted instead of exploded. So are addresses, except for
    the requested ``origin`` and ``dest`` fields. Only the ``PER_LOAD_BUILDERS`` named in ``sources`` are joined.
    """
    tables.require(
        "loads",
        "load_addresses",
        "status_events",
        "fiscal_days",
        "facilities",
        *sources,
    )
    df = left_join_all(
        _build_load_rows(tables.loads, tables, *sources),
        _aggregate_status_events(tables.status_events),
    )
    parts = address_parts.build_address_parts(tables, fields)
    df = df.join(address_parts.count_address_parts(parts, tables.facilities), LOAD_ID)
    for endpoint, field_names in fields.items():
        row_count_col = f"{ENDPOINT_ROLES[endpoint]}_rows"
        state_count_col = f"{ENDPOINT_ROLES[endpoint]}_states"
        endpoint_columns = {f"{endpoint}_{name}": name for name in field_names}
        endpoint_columns |= {
            row_count_col: "copies",
            state_count_col: when(col("has_state"), col("copies")),
        }
        endpoint_df = parts.where(address_parts.is_kind(endpoint)).select(
            LOAD_ID, *alias_columns(**endpoint_columns)
        )
        df = left_join_all(
            df.drop(row_count_col, state_count_col), endpoint_df
        ).withColumn(state_count_col, coalesce_zero(state_count_col))
    reason_pair_count = math.prod(
        at_least_one(array_size(name)) for name in LATE_REASON_STAGES
    )
    weighted_df = df.withColumn(
        "master_rows", address_parts.combination_count() * reason_pair_count
    )
    return weighted_df.where(col("master_rows") > 0).drop(*LATE_REASON_STAGES)


def prefilter_sources(tables: Tables, selected_loads: DataFrame) -> Tables:
    """Prefilter the master's sources to the loads in ``selected_loads``, which must be materialized.

    The ids, or a Bloom filter if there are many, are broadcast to the scan tasks so that few unrelated rows are
    shuffled. The loads table determines which loads appear in the master, so it is filtered exactly.
    """
    tables.require(*MASTER_SOURCES)
    load_ids = selected_loads.select(LOAD_ID)
    prefilter = build_key_prefilter(load_ids)
    filtered = tables.replace(
        **{name: prefilter(getattr(tables, name)) for name in PER_LOAD_SOURCES}
    )
    return (
        filtered
        if is_broadcastable(load_ids)
        else filtered.replace(loads=filtered.loads.join(load_ids, LOAD_ID, "left_semi"))
    )


def build_master_for_loads(
    tables: Tables, selected_loads: DataFrame, *, count_first: bool = False
) -> DataFrame:
    """Build the master rows for ``selected_loads``, also prefiltering freight bills by these loads' invoice numbers."""
    filtered = prefilter_sources(tables, selected_loads)
    invoice_numbers = materialize(
        filtered.price_charges.select("invoice_number").dropna().distinct()
    )
    bills = prefilter_by_keys(tables.freight_bills, invoice_numbers)
    return shipment_master(
        filtered.replace(freight_bills=bills), count_first=count_first
    )


def summarize_messages(events: DataFrame) -> DataFrame:
    """Aggregate milestones and late reasons per load and reason code, including loads with only position pings.

    Each reason is a struct, to distinguish a message with a null code from no message. Including the code in the
    grouping key allows hash aggregation and avoids a sort.
    """
    detail_code = col("detail_code")
    group_key = struct(LOAD_ID, "status_reason_code")
    blank_if_ping = when(
        detail_code != tracking.POSITION_PING_CODE, detail_code
    ).otherwise("")
    keyed_events = events.withColumns(
        {LOAD_ID: group_key, "detail_code": blank_if_ping}
    )
    stage_flags = {
        name: bool_or(detail_code == tracking.LATE_STAGE_CODES[stage])
        for name, stage in LATE_REASON_STAGES.items()
    }
    milestones = tracking.aggregate_milestones(
        keyed_events, *alias_columns(**stage_flags)
    ).withColumnRenamed(LOAD_ID, "key")
    reasons = {
        name: when(col(name), struct("key.status_reason_code"))
        for name in LATE_REASON_STAGES
    }
    return milestones.select(
        f"key.{LOAD_ID}", *MILESTONE_COLUMNS, *alias_columns(**reasons)
    )


def merge_message_updates(
    history: DataFrame, updates: DataFrame, undated_events: DataFrame
) -> DataFrame:
    """Incrementally compute the rows that a full rebuild would produce for the loads in ``updates``.

    ``updates`` is the materialized ``summarize_messages`` output for new messages. The stored master's ``history``
    replaces the earlier messages, so messages must be append-only. It cannot represent a message with neither a
    timestamp nor a reason, so ``undated_events`` must be reprocessed.

    The master repeats a load's other columns for each pair of late reasons, so the rows of one pair supply all data
    from the other sources. A single join selects both that pair and the load's current version.
    """
    prefilter = build_key_prefilter(updates.select(LOAD_ID))
    versioned_pair = struct(VERSION_COLUMN, *LATE_REASON_STAGES)
    filtered_history = prefilter(history)
    stored_reasons = {
        name: when(
            isnotnull(name) | isnotnull(time_col),
            struct(*alias_columns(status_reason_code=name)),
        )
        for name, time_col in REASON_TIME_COLUMNS.items()
    }
    partial_milestones = (
        filtered_history.select(
            LOAD_ID,
            *MILESTONE_COLUMNS,
            *alias_columns(pair=versioned_pair, **stored_reasons),
        )
        .unionByName(
            updates.withColumn("has_news", lit(True)), allowMissingColumns=True
        )
        .unionByName(
            summarize_messages(prefilter(undated_events)), allowMissingColumns=True
        )
    )
    reasons = {
        name: collect_set(name)["status_reason_code"] for name in LATE_REASON_STAGES
    }
    merged = tracking.merge_partial_milestones(
        partial_milestones,
        *alias_columns(pair=F.max("pair"), has_news=bool_or("has_news"), **reasons),
    )
    message_rows = spread(merged.where("has_news"), *LATE_REASON_STAGES)
    unchanged = struct(
        *(name for name in MASTER_COLUMNS if name not in message_rows.columns)
    )
    stored_rows = filtered_history.where(col(VERSION_COLUMN)["is_row"]).select(
        LOAD_ID, *alias_columns(pair=versioned_pair, unchanged=unchanged)
    )
    return (
        stored_rows.join(message_rows, [LOAD_ID, "pair"])
        .select("*", "unchanged.*")
        .select(*MASTER_COLUMNS)
    )


def select_endpoint_addresses(endpoints: DataFrame, endpoint: str) -> DataFrame:
    """Select the origin or destination addresses of loads, aliased to the master's column names."""
    return endpoints.where(is_endpoint(endpoint)).select(
        LOAD_ID,
        *alias_columns(**{f"{endpoint}_{name}": name for name in ADDRESS_FIELDS}),
    )


def select_core_columns(master: DataFrame) -> DataFrame:
    """Drop the detail columns from master rows."""
    return master.drop(*DETAIL_COLUMNS)


def sort_newest_first(master: DataFrame) -> DataFrame:
    """Sort master rows newest first for browsing. The master itself is unsorted, as no report needs an order."""
    return master.orderBy(desc_nulls_last("shipment_created_date"), LOAD_ID)


def _build_load_rows(
    load_records: DataFrame, tables: Tables, *sources: str
) -> DataFrame:
    """Build one row per load, shipment and responsible carrier, joined to the ``PER_LOAD_BUILDERS`` output for ``sources``."""
    array_columns = {
        "shipment": array_compact("shipments"),
        "carrier": loads.filter_responsible_carriers(),
    }
    df = with_fiscal_day(
        loads.parse_load_times(load_records), tables.fiscal_days, "report_dt"
    )
    df = spread(
        df.withColumns(
            {**array_columns, "by_truckload": loads.has_truckload_carrier()}
        ),
        *array_columns,
    )
    df = df.withColumns(
        loads.carrier_fields(col("carrier")) | loads.shipment_fields(col("shipment"))
    )
    # Large inputs use a sort-merge join anyway. The hint lets a small input be read without waiting for the others.
    return left_join_all(
        df.hint("merge"),
        *(PER_LOAD_BUILDERS[source](getattr(tables, source)) for source in sources),
    )


def _aggregate_status_events(events: DataFrame) -> DataFrame:
    """Aggregate each load's milestones and arrays of distinct late reason codes in a single pass over the messages."""
    reasons = {
        name: collect_set(
            when(
                col("detail_code") == tracking.LATE_STAGE_CODES[stage],
                struct("status_reason_code"),
            )
        )
        for name, stage in LATE_REASON_STAGES.items()
    }
    return tracking.aggregate_milestones(events, *alias_columns(**reasons))


def _build_message_rows(events: DataFrame) -> DataFrame:
    """Build the master columns derived from status messages, with one row per load and pair of late reasons."""
    reason_codes = {
        name: col(f"{name}.status_reason_code") for name in LATE_REASON_STAGES
    }
    df = spread(
        _aggregate_status_events(events).withColumns(reason_codes), *LATE_REASON_STAGES
    )
    return df.select(*(name for name in df.columns if name in MASTER_COLUMNS))
