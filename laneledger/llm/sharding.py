"""Balanced label propagation for assigning documents to evenly sized shards that co-locate linked documents.

Documents that share a *link* key (a text, a host, an edge ID) are neighbours, and neighbours in different shards
form a cut edge. Edges are counted per link and shard, never materialized, so a link may have any number of documents.

Each linked document starts in a shard chosen by hash. In each round it requests a move to the shard that holds most
of its neighbours. A shard's quota is its free capacity plus the capacity released by outgoing moves, and is allocated
to the highest gains first (Ugander and Backstrom, 2013). Documents without neighbours cannot affect the edge cut, so
they skip propagation and are used at the end to fill each shard to capacity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.llm import ragged
from laneledger.llm.frames import unpack_row, pack_row
from laneledger.session import materialize

# Joins on link are salted into up to this many buckets so that a hot key does not land in a single task.
NUM_SALTS = 1024

# Gains are bucketed by powers of two, capped at the last band.
NUM_GAIN_BANDS = 8

NO_SHARD, DRAWS = -1, 2**30


class PropagationConfig(NamedTuple):
    """Propagation stops when no move has a gain, when ``patience`` consecutive rounds each reduce the edge cut by a
    fraction below ``tolerance``, or after ``max_rounds``. The best round is used, and shards are always balanced.
    """

    max_rounds: int = 20
    tolerance: float = 0.01
    patience: int = 2


class MoveRequests(NamedTuple):
    """Total node ``weight`` by current ``shard``, requested ``target`` (or ``NO_SHARD``) and gain ``band``."""

    shard: np.ndarray
    target: np.ndarray
    band: np.ndarray
    weight: np.ndarray


def duplicate_text_links() -> Column:
    """Return link keys that connect documents with identical text. Null texts are not linked."""
    return array(sha2("text", 256))


def _explode_links(nodes: DataFrame) -> DataFrame:
    """Return one row per document and link, with a join salt."""
    return nodes.select(
        "node",
        "shard",
        *alias_columns(
            link=explode("links"), salt=pmod(xxhash64("node"), lit(NUM_SALTS))
        ),
    )


def _filter_linked_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have neighbours, keeping only their shared links."""
    node_links = _explode_links(nodes)
    link_counts = node_links.groupBy("link").agg(
        *alias_columns(holders=count("*"), salts=collect_set("salt"))
    )
    shared_links = link_counts.where(col("holders") > 1).select(
        "link", explode("salts").alias("salt")
    )
    links_by_node = (
        node_links.join(shared_links, ["link", "salt"])
        .groupBy("node")
        .agg(sort_array(collect_list("link")).alias("links"))
    )
    return nodes.drop("links").join(links_by_node, "node")


def _propose_moves(
    nodes: DataFrame, closed_shards: list[int], round_index: int
) -> DataFrame:
    """Add same-shard (``near``) and cross-shard (``apart``) neighbour counts, any ``target`` shard and its gain ``band``.

    Each link votes for the open shard that holds most of its other documents. Ties between two shards are broken by
    hash so that documents move in only one direction; otherwise they would just swap shards.
    """
    node_links = _explode_links(nodes)
    node_count = col("holders")
    is_closed = col("shard").isin(closed_shards)
    shard_rank = struct(
        node_count, xxhash64("link", "shard", lit(round_index)).alias("lot"), "shard"
    )
    top_shards = F.slice(
        sort_array(collect_list(when(~is_closed, shard_rank)), asc=False), 1, 2
    )
    link_counts = node_links.groupBy("link", "shard").agg(
        *alias_columns(holders=count("*"), salts=collect_set("salt"))
    )
    link_stats = link_counts.groupBy("link").agg(
        *alias_columns(leading=top_shards, everyone=F.sum(node_count))
    )
    vote = get(F.filter("leading", lambda other: other["shard"] != col("shard")), 0)
    link_votes = link_counts.join(link_stats, "link").select(
        "link",
        "shard",
        *alias_columns(
            salt=explode("salts"),
            near=node_count - 1,
            apart=col("everyone") - node_count,
        ),
        *alias_columns(
            target=vote["shard"],
            pull=vote["holders"],
            may_go=is_closed | (vote > shard_rank),
        ),
    )
    neighbour_counts = alias_columns(near=F.sum("near"), apart=F.sum("apart"))
    candidate = struct(
        F.sum("pull").alias("pull"),
        xxhash64(F.min("link"), "target").alias("lot"),
        "target",
    )
    proposals = (
        node_links.join(link_votes, ["link", "shard", "salt"])
        .repartition("node")
        .groupBy("node", "target")
        .agg(*neighbour_counts, when(bool_or("may_go"), candidate).alias("choice"))
        .groupBy("node")
        .agg(*neighbour_counts, F.max("choice").alias("choice"))
    )
    gain = col("choice.pull") - col("near")
    target = when(gain > 0, col("choice.target")).otherwise(NO_SHARD)
    band = when(gain > 0, least(floor(log2(gain)), lit(NUM_GAIN_BANDS - 1))).otherwise(
        0
    )
    return nodes.join(proposals, "node").select(
        *nodes.columns, "near", "apart", *alias_columns(target=target, band=band)
    )


def compute_admission_rates(
    requests: MoveRequests, capacities: np.ndarray
) -> np.ndarray:
    """Return the largest fraction of moves that can be admitted per target and band without exceeding capacity.

    Rejected nodes stay in their source shard and reduce its quota, so the rates are iterated until they converge.
    """
    num_shards = len(capacities)
    free_capacity = capacities - np.bincount(
        requests.shard, requests.weight, num_shards
    )
    source, target, band, weight = (
        column[requests.target != NO_SHARD] for column in requests
    )
    demand = np.bincount(
        target * NUM_GAIN_BANDS + band, weight, num_shards * NUM_GAIN_BANDS
    ).reshape(num_shards, NUM_GAIN_BANDS)
    higher_gain_demand = demand.sum(axis=1, keepdims=True) - demand.cumsum(axis=1)
    rates = np.ones(demand.shape)
    previous_rates = np.inf
    while np.max(previous_rates - rates) > 1e-6:
        quotas = free_capacity + np.bincount(
            source, weight * rates[target, band], num_shards
        )
        new_rates = np.clip(
            (quotas[:, None] - higher_gain_demand) / np.maximum(demand, 1), 0, 1
        )
        rates, previous_rates = np.where(demand > 0, new_rates, 1), rates
    return rates


def _find_oversubscribed_shards(
    requests: MoveRequests, rates: np.ndarray, capacities: np.ndarray
) -> list[int]:
    """Return the shards that reject incoming nodes which the other shards have capacity for."""
    target, band, weight = (
        column[requests.target != NO_SHARD] for column in requests[1:]
    )
    rejected_weight = np.bincount(target, weight * (1 - rates[target, band]))
    return np.flatnonzero(
        (rejected_weight > 0)
        & (rejected_weight <= capacities.sum() - requests.weight.sum())
    ).tolist()


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    """Return ``values[index]`` as a column. Intended for lookup tables with a few entries per shard or partition."""

    def lookup(indices: pa.Array) -> pa.Array:
        return pa.array(values[indices.to_numpy()], pa.int64())

    return arrow_udf(lookup, "long")(index)


def _propagate_labels(
    nodes: DataFrame, capacities: np.ndarray, settings: PropagationConfig
) -> DataFrame:
    """Return the assignment from the round with the fewest cut edges, with same-shard neighbour counts in ``near``."""
    spark = nodes.sparkSession
    closed_shards = []
    best_assignment = None
    best_cut = np.inf
    stalled_rounds = 0
    for round_index in range(settings.max_rounds + 1):
        proposals = materialize(_propose_moves(nodes, closed_shards, round_index))
        totals = (
            proposals.groupBy("shard", "target", "band")
            .agg(F.sum("weight"), F.sum(col("apart") / 2))
            .toArrow()
        )
        *columns, cuts = (column.to_numpy() for column in totals.columns)
        requests, cut = MoveRequests(*columns), cuts.sum()
        stalled_rounds = (
            0 if cut < best_cut * (1 - settings.tolerance) else stalled_rounds + 1
        )
        if cut < best_cut:
            best_assignment, best_cut = proposals, cut
        if (
            not cut
            or stalled_rounds >= settings.patience
            or (not closed_shards and np.all(requests.target == NO_SHARD))
        ):
            break

        rates = compute_admission_rates(requests, capacities)
        # While the cut keeps improving, close oversubscribed shards so that nodes try their next-best target.
        closed_shards = (
            []
            if stalled_rounds
            else closed_shards
            + _find_oversubscribed_shards(requests, rates, capacities)
        )
        target, band = np.indices(rates.shape).reshape(2, -1)
        rates_df = spark.createDataFrame(
            pa.table({"target": target, "band": band, "share": rates.ravel()})
        )
        is_admitted = (
            pmod(xxhash64("lot", lit(round_index)), lit(DRAWS)) < col("share") * DRAWS
        )
        nodes = (
            proposals.join(broadcast(rates_df), ["target", "band"], "left")
            .withColumn(
                "shard", when(is_admitted, col("target")).otherwise(col("shard"))
            )
            .select(*nodes.columns)
        )
    return best_assignment


def _order_nodes_globally(nodes: DataFrame) -> DataFrame:
    """Sort by shard and descending ``near``, adding a global row index (``place``) and preceding weight (``before``)."""
    sort_keys = "shard", desc("near"), "first_link", "lot", "node"

    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset, weight_offset = 0, 0
        for batch in batches:
            cumulative_weight = weight_offset + ragged.lengths_to_bounds(
                batch["weight"].to_numpy()
            )
            new_columns = (
                np.full(len(batch), TaskContext.get().partitionId()),
                row_offset + np.arange(len(batch)),
                cumulative_weight[:-1],
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "part", "place", "before"],
            )
            row_offset = row_offset + len(batch)
            weight_offset = cumulative_weight[-1]

    partitioned = materialize(
        nodes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("node", "shard", "weight")
        .mapInArrow(
            add_running_totals,
            "node long, shard long, weight long, part long, place long, before long",
        )
    )
    partition_totals = _collect_totals(
        partitioned, col("part"), count("*"), F.sum("weight")
    )
    offsets = (
        _lookup_by_index(ragged.lengths_to_bounds(totals), col("part"))
        for totals in partition_totals
    )
    return partitioned.withColumns(
        {name: col(name) + offset for name, offset in zip(("place", "before"), offsets)}
    )


def _collect_totals(
    df: DataFrame, index: Column, *aggregates: Column, size: int = 0
) -> np.ndarray:
    """Collect each aggregate into a dense array keyed by ``index``, with 0 for missing groups."""
    indices, *values = (
        column.fill_null(0).to_numpy()
        for column in df.groupBy(index).agg(*aggregates).toArrow()
    )
    totals = np.zeros((len(values), max(size, indices.max(initial=0) + 1)), np.int64)
    totals[:, indices] = values
    return totals


def _rebalance_shards(nodes: DataFrame, capacities: np.ndarray) -> DataFrame:
    """Return each ``node``'s final ``shard`` and ``slot``.

    Moves are admitted by sampling, so a shard can slightly exceed capacity; its least connected documents are evicted.
    These and the documents without neighbours form a pool, split into contiguous ranges that fill each shard.
    """
    ordered = materialize(_order_nodes_globally(nodes))
    num_buckets = len(capacities) + 1
    bucket = col("shard") - NO_SHARD
    weight = col("weight")
    weight_offset = col("before")
    (loads,) = _collect_totals(ordered, bucket, F.sum(weight), size=num_buckets)
    within_capacity = weight_offset + weight <= _lookup_by_index(
        ragged.lengths_to_bounds(loads)[:-1] + np.append(0, capacities), bucket
    )
    ordered = ordered.withColumn("stays", within_capacity)
    retained_totals = _collect_totals(
        ordered.where("stays"),
        bucket,
        count("*"),
        F.sum(weight),
        F.min("place"),
        size=num_buckets,
    )
    retained_counts, retained_weights, retained_starts = retained_totals
    range_ends = np.cumsum(capacities - retained_weights[1:])

    def find_target_shards(midpoints: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(range_ends, midpoints.to_numpy(), "right"))

    midpoint = (
        weight_offset
        - _lookup_by_index(np.cumsum(retained_weights), bucket)
        + shiftright(weight, 1)
    )
    reassigned = ordered.where(~col("stays")).select(
        "node",
        arrow_udf(find_target_shards, "long")(midpoint).alias("shard"),
        (col("place") - _lookup_by_index(np.cumsum(retained_counts), bucket)).alias(
            "place"
        ),
    )
    (reassigned_starts,) = _collect_totals(
        reassigned, col("shard"), F.min("place"), size=len(capacities)
    )

    def assign_slots(df: DataFrame, offsets: np.ndarray) -> DataFrame:
        return df.select(
            "node",
            "shard",
            (col("place") + _lookup_by_index(offsets, col("shard"))).alias("slot"),
        )

    return assign_slots(ordered.where("stays"), -retained_starts[1:]).union(
        assign_slots(reassigned, retained_counts[1:] - reassigned_starts)
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: Column | None = None,
    weight: Column | None = None,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot`` within the shard, numbered consecutively from 0.

    :param links: an array of keys per row; rows that share a key are neighbours. Defaults to ``duplicate_text_links``.
    :param weight: the quantity to balance, such as bytes; nulls and values below 1 count as 1. Each shard's total is
        within the largest row weight of the mean. By default, shard row counts differ by at most one.

    Every row is assigned regardless of text length. Null texts and null keys create no links, empty texts match each
    other, and duplicate rows get separate slots. Groups too large for one shard are split across several. Random
    choices are hashed from ``doc_id`` and the keys, so input order does not matter. Empty input produces empty output.
    Input columns are preserved, except ``shard`` and ``slot``. They are materialized once and shuffled once, so drop
    the text if only the assignment is needed. The driver holds a few aggregates per pair of shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keys = array_compact(duplicate_text_links() if links is None else links)
    weight = greatest(lit(1), lit(1) if weight is None else weight).cast("long")
    hashed_keys = array_distinct(transform(keys, lambda key: xxhash64(key)))
    # Materialize the generated node IDs so that task retries cannot change them.
    node_cols = alias_columns(
        node=monotonically_increasing_id(), links=hashed_keys, weight=weight
    )
    rows = materialize(docs.select(pack_row(), *node_cols))
    base_capacity, remainder = divmod(
        rows.agg(F.sum("weight")).first()[0] or 0, num_shards
    )
    capacities = base_capacity + (np.arange(num_shards) < remainder)

    node_hash = xxhash64("row.doc_id", "links")
    nodes = rows.select(
        "node",
        "links",
        "weight",
        *alias_columns(lot=node_hash, shard=pmod(node_hash, lit(num_shards))),
    )
    linked_nodes = _propagate_labels(
        materialize(_filter_linked_nodes(nodes)), capacities, settings
    )
    linked_nodes = linked_nodes.select(
        "node", "shard", "near", col("links")[0].alias("first_link")
    )
    all_nodes = (
        nodes.select("node", "weight", "lot")
        .join(linked_nodes, "node", "left")
        .fillna({"shard": NO_SHARD})
    )
    assigned = rows.select("row", "node").join(
        _rebalance_shards(all_nodes, capacities), "node"
    )
    return unpack_row(assigned, col("shard").cast("int").alias("shard"), "slot")


def count_shard_edges(sharded: DataFrame, links: Column | None = None) -> DataFrame:
    """Count each ``shard``'s ``inner_edges`` and ``cut_edges`` to measure how well an assignment co-locates neighbours.

    Two rows have one edge per shared key in ``links``, and a cut edge counts towards both of its shards. Shards
    without links are omitted. Pairs are never materialized; each link has at most one count per shard.
    """
    keys = array_distinct(
        array_compact(duplicate_text_links() if links is None else links)
    )
    node_count = col("count")
    link_counts = (
        sharded.select("shard", explode(keys).alias("link"))
        .groupBy("link", "shard")
        .count()
    )
    link_counts = link_counts.withColumn(
        "apart", F.sum(node_count).over(Window.partitionBy("link")) - node_count
    )
    inner_edges = shiftright(node_count * (node_count - 1), 1)
    cut_edges = node_count * col("apart")
    return link_counts.groupBy("shard").agg(
        *alias_columns(inner_edges=F.sum(inner_edges), cut_edges=F.sum(cut_edges))
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard`` with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(str(output_dir), partitionBy="shard")
