"""Derive the address data for a load's master rows in a single pass over its addresses.

A load's master rows are the Cartesian product of six kinds of *parts*: shipper and consignee addresses, origin and
destination sites, and destination states and cost centres. Reports only need the counts. The master table needs the
combinations, which are salted into grid *cells* of bounded size to distribute a skewed load across many tasks.
Loads known not to be skewed need no salting: their few addresses are collected in one shuffle.
"""

import itertools
import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    when,
)

from laneledger.functions.columns import expand_struct_once, alias_columns
from laneledger.functions.rules import is_false_or_null
from laneledger.operators import addresses
from laneledger.operators.addresses import ENDPOINT_ROLES, is_endpoint
from laneledger.operators.grouping import spread
from laneledger.operators.joins import left_join_all, skew_join_aggregate, look_up
from laneledger.operators.loads import has_truckload_carrier
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.tables import Tables

# The part kinds that are deduplicated within each load, mapped to their deduplication keys.
ADDRESS_PART_FIELDS = {
    "origin_site": ("site_name", "zip"),
    "dest_site": ("site_name", "zip"),
    "region": ("state",),
    "cost_center": ("cost_center",),
}
PART_KINDS = (*ENDPOINT_ROLES, *ADDRESS_PART_FIELDS)
SITE_KINDS = ("origin_site", "dest_site")

ROWS_PER_CELL = 20_000

AddressFields = Mapping[str, Sequence[str]]


def is_kind(*kinds: str) -> Column:
    return col("kind").isin([PART_KINDS.index(kind) for kind in kinds])


def build_address_parts(tables: Tables, fields: AddressFields) -> DataFrame:
    """Return each load's distinct parts with ``kind`` and ``copies``. Endpoint addresses keep only their ``fields``."""
    keys_by_kind = {
        endpoint: ("has_state", *fields.get(endpoint, ()))
        for endpoint in ENDPOINT_ROLES
    } | ADDRESS_PART_FIELDS
    origin_kinds = [
        index for index, kind in enumerate(PART_KINDS) if kind.startswith("origin")
    ]
    dest_kinds = [
        index for index in range(len(PART_KINDS)) if index not in origin_kinds
    ]
    endpoints = addresses.load_endpoints(tables.load_addresses).where(
        isnotnull(LOAD_ID)
    )
    exploded = endpoints.select(
        "*",
        isnotnull("state").alias("has_state"),
        explode(
            when(is_endpoint("origin"), lit(origin_kinds)).otherwise(lit(dest_kinds))
        ).alias("kind"),
    )
    exploded = exploded.withColumn(
        "delivered_to", when(is_kind("cost_center"), col("location_code"))
    )
    key_columns = [
        when(
            is_kind(*(kind for kind in PART_KINDS if name in keys_by_kind[kind])),
            col(name),
        ).alias(name)
        for name in dict.fromkeys(itertools.chain(*keys_by_kind.values()))
    ]
    parts = (
        addresses.with_cost_center(exploded, tables.facilities, "delivered_to")
        .where(~is_kind("cost_center") | isnotnull("cost_center"))
        .groupBy(LOAD_ID, *key_columns, "kind")
        .agg(F.count("*").alias("copies"))
    )
    # Block predicate pushdown through the aggregate so that all consumers reuse one scan and shuffle.
    return parts.select(LOAD_ID, expand_struct_once(F.struct(*parts.columns[1:])))


def count_address_parts(parts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count each load's addresses per endpoint (in total and with a state), plants, regions and cost centres."""
    plant_counts = (
        addresses.get_plants_by_site_name(facilities)
        .groupBy("site_name")
        .agg(F.count("*").alias("plants"))
    )
    copies = col("copies")
    counts = {"region_rows": ("region", 1), "cost_center_rows": ("cost_center", 1)}
    for endpoint, role in ENDPOINT_ROLES.items():
        counts[f"{role}_rows"] = endpoint, copies
        counts[f"{role}_states"] = endpoint, when(col("has_state"), copies).otherwise(0)
        counts[f"{endpoint}_plant_rows"] = f"{endpoint}_site", coalesce(
            "plants", lit(1)
        )
    sums = (
        F.sum(when(is_kind(kind), count).otherwise(0)).alias(name)
        for name, (kind, count) in counts.items()
    )
    return look_up(parts, plant_counts, "site_name").groupBy(LOAD_ID).agg(*sums)


def at_least_one(count: Column | str) -> Column:
    return greatest(count, lit(1))


def combination_count() -> Column:
    """Compute a load's join fan-out from the ``count_address_parts`` columns.

    An address pair counts only if at least one address has a state, and plants count only for truckloads.
    """
    address_counts = [at_least_one(f"{role}_rows") for role in ENDPOINT_ROLES.values()]
    null_state_counts = [
        total - col(f"{role}_states")
        for total, role in zip(address_counts, ENDPOINT_ROLES.values())
    ]
    plant_counts = [
        when(col("by_truckload"), col(f"{endpoint}_plant_rows"))
        for endpoint in ENDPOINT_ROLES
    ]
    multipliers = map(at_least_one, [*plant_counts, "region_rows", "cost_center_rows"])
    return math.prod(
        multipliers,
        start=operator.mul(*address_counts) - operator.mul(*null_state_counts),
    )


def _build_salt_grids(parts: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the loads that need salting, each with the ``strides`` of a grid that has one axis per part kind.

    Each axis has ``length ** exponent`` buckets, with a shared exponent giving about ``ROWS_PER_CELL`` rows per cell.
    """
    weight = when(is_kind(*ENDPOINT_ROLES), col("copies")).otherwise(1)
    sizes = parts.groupBy(LOAD_ID).agg(
        *(F.sum(when(is_kind(kind), weight)).alias(kind) for kind in PART_KINDS)
    )
    is_truckload = col("by_truckload")
    lengths = [
        at_least_one(when(is_truckload, col(kind)) if kind in SITE_KINDS else kind)
        for kind in PART_KINDS
    ]
    exponent = 1 - try_divide(lit(math.log(ROWS_PER_CELL)), log("rows"))
    bucket_counts = (ceil(F.pow(length, exponent)) for length in lengths)
    strides = array(*itertools.accumulate(bucket_counts, operator.mul, initial=lit(1)))
    return (
        sizes.where(
            math.prod(at_least_one(kind).cast("double") for kind in PART_KINDS)
            > ROWS_PER_CELL
        )
        .join(
            loads.select(
                LOAD_ID, has_truckload_carrier().eqNullSafe(True).alias("by_truckload")
            ),
            LOAD_ID,
            "left",
        )
        .withColumn(
            "rows",
            greatest(
                math.prod(length.cast("double") for length in lengths),
                lit(ROWS_PER_CELL),
            ),
        )
        .select(
            LOAD_ID,
            *alias_columns(has_sites=is_truckload.eqNullSafe(True), strides=strides),
        )
    )


def _assign_grid_cells(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each part to every grid ``cell`` in its hash bucket. Duplicate addresses are split across buckets."""
    kind, copies, num_splits, replica_index = map(
        col, ("kind", "copies", "shares", "number")
    )
    stride, next_stride, num_cells = (
        coalesce(col("strides")[axis], lit(1))
        for axis in (kind, kind + 1, len(PART_KINDS))
    )

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    num_buckets = int_div(next_stride, stride)
    split_index = replica_index % num_splits
    cell_offset = int_div(replica_index, num_splits)
    bucket = pmod(F.hash(*parts.columns) + split_index, num_buckets)
    return (
        skew_join_aggregate(parts, grids, [LOAD_ID], "left")
        .where(~(is_kind(*SITE_KINDS) & col("has_sites").eqNullSafe(False)))
        .withColumn(
            "shares",
            when(is_kind(*ENDPOINT_ROLES), least(copies, num_buckets)).otherwise(1),
        )
        .withColumn(
            "number",
            explode(
                sequence(
                    lit(0).cast("long"),
                    num_splits * int_div(num_cells, num_buckets) - 1,
                )
            ),
        )
        .withColumns(
            {
                "cell": int_div(cell_offset, stride) * next_stride
                + bucket * stride
                + cell_offset % stride,
                "copies": int_div(copies + split_index, num_splits),
            }
        )
    )


def _enrich_address_parts(parts: DataFrame, tables: Tables) -> DataFrame:
    """Join states to their regions and sites to their plants. A site yields one row per plant."""
    plants = addresses.get_plants_by_site_name(tables.facilities).withColumnRenamed(
        "site_name", "site"
    )
    keyed_parts = parts.withColumn("site", when(is_kind(*SITE_KINDS), col("site_name")))
    with_plants = look_up(keyed_parts, plants, "site").fillna(addresses.PLANT_DEFAULTS)
    return addresses.with_region(with_plants, tables.state_regions, "state")


def join_addresses(df: DataFrame, tables: Tables, fields: Sequence[str]) -> DataFrame:
    """Join each row to every combination of its load's parts that has an origin or destination state.

    Each part is a struct column named after its kind, null if the load has none. Only ``by_truckload`` rows get sites.
    Every combination belongs to exactly one cell, and nearly every load fits in a single cell.
    """
    spark = df.sparkSession
    # Set the count explicitly, or Spark would coalesce the partitions, which look small until they are exploded.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    parts = build_address_parts(tables, dict.fromkeys(ENDPOINT_ROLES, fields))
    join_keys = [LOAD_ID, "cell"]
    grids = _build_salt_grids(parts, tables.loads)
    part_structs = (
        dict.fromkeys(ENDPOINT_ROLES, F.struct("copies", *fields))
        | dict.fromkeys(SITE_KINDS, F.struct(*addresses.PLANT_DEFAULTS))
        | {
            "region": F.struct(*addresses.REGION_DEFAULTS),
            "cost_center": col("cost_center"),
        }
    )
    array_aggs = (
        collect_list(when(is_kind(kind), struct)).alias(kind)
        for kind, struct in part_structs.items()
    )
    # An empty array on a salted axis is an empty bucket. On any other axis, the load has no part of that kind.
    has_empty_bucket = " OR ".join(
        f"strides[{axis}] < strides[{axis + 1}] AND size({kind}) = 0"
        for axis, kind in enumerate(PART_KINDS)
    )
    combinations = (
        _enrich_address_parts(_assign_grid_cells(parts, grids), tables)
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys, "strides")
        .agg(*array_aggs)
        .where(is_false_or_null(expr(has_empty_bucket)))
        .transform(spread, *ENDPOINT_ROLES, "region", "cost_center")
        .where("origin.state IS NOT NULL OR dest.state IS NOT NULL")
        .withColumn(
            "copy",
            expr(
                "explode(sequence(1, ifnull(origin.copies, 1) * ifnull(dest.copies, 1)))"
            ),
        )
        .select(*join_keys, *PART_KINDS)
    )
    cells = expr(f"explode(sequence(0L, ifnull(strides[{len(PART_KINDS)}] - 1, 0)))")
    joined = (
        left_join_all(df, grids)
        .withColumn("cell", cells)
        .repartition(num_partitions, *join_keys)
        .join(combinations, join_keys)
    )
    return spread(
        joined.withColumns(
            {kind: when(col("by_truckload"), col(kind)) for kind in SITE_KINDS}
        ),
        *SITE_KINDS,
    )


def find_skewed_loads(load_addresses: DataFrame) -> DataFrame:
    """Return the loads that would exceed ``ROWS_PER_CELL`` combinations if all their address parts were distinct."""
    count_aggs = (
        count_if(is_endpoint(endpoint)).alias(endpoint) for endpoint in ENDPOINT_ROLES
    )
    max_part_counts = (
        at_least_one("origin" if kind.startswith("origin") else "dest").cast("double")
        for kind in PART_KINDS
    )
    endpoint_counts = (
        addresses.load_endpoints(load_addresses).groupBy(LOAD_ID).agg(*count_aggs)
    )
    return endpoint_counts.where(math.prod(max_part_counts) > ROWS_PER_CELL).select(
        LOAD_ID
    )


def _collect_address_parts(tables: Tables, fields: Sequence[str]) -> DataFrame:
    """Return one row per load with an array of parts for each kind, before the plant and region lookups."""
    location_codes = (
        tables.facilities.select(col("loc_code").alias("location_code"))
        .dropna()
        .distinct()
    )
    cost_centers = addresses.with_cost_center(
        location_codes, tables.facilities
    ).groupBy("location_code")
    cost_centers = cost_centers.agg(collect_set("cost_center").alias("centers"))
    endpoints = look_up(
        addresses.load_endpoints(tables.load_addresses), cost_centers, "location_code"
    )
    array_aggs = {
        endpoint: collect_list(when(is_endpoint(endpoint), col("address")))
        for endpoint in ENDPOINT_ROLES
    }
    array_aggs["centers"] = collect_list(when(is_endpoint("dest"), col("centers")))
    parts = {
        f"{endpoint}_site": arrays_zip(
            *alias_columns(site_name=f"{endpoint}.site_name", zip=f"{endpoint}.zip")
        )
        for endpoint in ENDPOINT_ROLES
    }
    parts |= {"region": col("dest.state"), "cost_center": flatten("centers")}
    aggregated = (
        endpoints.withColumn("address", F.struct(*fields))
        .groupBy(LOAD_ID)
        .agg(*alias_columns(**array_aggs))
    )
    return aggregated.select(
        LOAD_ID,
        *ENDPOINT_ROLES,
        *(array_distinct(values).alias(kind) for kind, values in parts.items()),
    )


def _explode_combinations(df: DataFrame) -> DataFrame:
    """Like ``spread`` for short arrays, but with one explode: a mixed-radix index selects each combination's parts."""
    lengths = [at_least_one(array_size(kind)).cast("long") for kind in PART_KINDS]
    *strides, count = itertools.accumulate(lengths, operator.mul, initial=lit(1))
    selected_parts = {
        kind: get(
            kind, (call_function("div", col("number"), stride) % length).cast("int")
        )
        for kind, stride, length in zip(PART_KINDS, strides, lengths)
    }
    return (
        df.withColumn("number", explode(sequence(lit(0), count - 1)))
        .withColumns(selected_parts)
        .drop("number")
    )


def join_addresses_unsalted(
    df: DataFrame, tables: Tables, fields: Sequence[str]
) -> DataFrame:
    """Like ``join_addresses``, for when ``find_skewed_loads`` is empty. Input partitioned by load is not reshuffled."""

    def enrich_part(
        df: DataFrame,
        kind: str,
        join_key: str,
        lookup: DataFrame,
        defaults: dict,
        has_part: Column,
    ) -> DataFrame:
        records = lookup.fillna(defaults).select(
            "key", F.struct(*defaults).alias("record")
        )
        record = coalesce(
            "record",
            F.struct(*(lit(value).alias(name) for name, value in defaults.items())),
        )
        joined = look_up(df.withColumn("key", col(join_key)), records, "key")
        return joined.withColumn(kind, when(has_part, record)).drop("key", "record")

    df = df.join(_collect_address_parts(tables, fields), LOAD_ID)
    df = df.withColumns(
        {kind: when(col("by_truckload"), col(kind)) for kind in SITE_KINDS}
    )
    df = _explode_combinations(df).where(
        "origin.state IS NOT NULL OR dest.state IS NOT NULL"
    )
    plants = addresses.get_plants_by_site_name(tables.facilities).withColumnRenamed(
        "site_name", "key"
    )
    for kind in SITE_KINDS:
        df = enrich_part(
            df,
            kind,
            f"{kind}.site_name",
            plants,
            addresses.PLANT_DEFAULTS,
            isnotnull(kind),
        )
    regions = tables.state_regions.withColumnRenamed("state_code", "key")
    return enrich_part(
        df, "region", "region", regions, addresses.REGION_DEFAULTS, isnotnull("dest")
    )
