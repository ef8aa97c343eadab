"""Graph algorithms built from joins and aggregations, checkpointed to shared storage to truncate lineage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.operators.joins import fits_broadcast, skew_join_aggregate, look_up
from laneledger.session import checkpoint, materialize

# Maximum number of edges a task holds in memory; may be exceeded by up to one Arrow batch.
EDGES_PER_BLOCK = 1_000_000

HOPS_PER_CHECKPOINT = 4


def _contract_blocks(edges: DataFrame, level: int, edges_per_block: int) -> DataFrame:
    """Label the nodes in each block of edges with the ``root`` of their component within that block.

    Roots are chosen by a hash salted with the level, so the ordering of node IDs cannot slow
    convergence on a long chain.
    """

    def contract_block(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        endpoints = (
            pa.chunked_array(block["a"].chunks + block["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate(
            [block["a_hash"].to_numpy(), block["b_hash"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        left, right = np.argsort(hash_order)[node_indices].reshape(2, -1)
        parents = np.arange(len(hashes))
        while len(left):
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            roots_differ = parents[left] != parents[right]
            left = parents[left[roots_differ]]
            right = parents[right[roots_differ]]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.table({"node": nodes, "root": nodes.take(parents)}).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield from contract_block(block)
                block = []
        if block:
            yield from contract_block(block)

    node_type = edges.schema["a"].dataType.simpleString()
    # Range partitioning co-locates adjacent IDs while still splitting high-degree nodes. Partitions much
    # smaller than a block are coalesced, because unnecessary splits add contraction levels.
    return (
        edges.repartitionByRange("a", "b")
        .coalesce(edges.count() // edges_per_block + 1)
        .withColumns(
            {
                f"{endpoint}_hash": xxhash64(lit(level), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
    )


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative node of its ``component``.

    Each task contracts its blocks of edges. A node that appears in multiple blocks links their roots;
    those links form the next, smaller graph, and this repeats until no edges remain. The choice of
    representative node is unspecified.
    """
    parents_by_level = []
    edges = checkpoint(edges.select("a", "b"))
    while not parents_by_level or not edges.isEmpty():
        roots = checkpoint(
            _contract_blocks(edges, len(parents_by_level), edges_per_block)
        )
        parents = roots.groupBy("node").agg(F.min("root").alias("component"))
        parents_by_level.append(parents)
        cross_block_edges = roots.join(parents, "node").where(
            col("root") != col("component")
        )
        edges = checkpoint(
            cross_block_edges.select(*alias_columns(a="component", b="root")).distinct()
        )

    labels = parents_by_level.pop()
    for parents in reversed(parents_by_level):
        component_mapping = labels.select(
            *alias_columns(component="node", merged_into="component")
        )
        labels = skew_join_aggregate(
            parents, component_mapping, ["component"], "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels


def group_by_shared_tags(
    item_tags: DataFrame, item_column: str, tag_column: str
) -> DataFrame:
    """Return the ``component`` of each item linked to another by shared tags, directly or transitively.

    Each item is linked to its tag's minimum item, which creates one edge per row rather than one per pair.
    """
    anchors = (
        item_tags.groupBy(tag_column)
        .agg(*alias_columns(anchor=F.min(item_column), items=count("*")))
        .where(col("items") > 1)
        .drop("items")
    )
    edges = skew_join_aggregate(item_tags, anchors, [tag_column]).where(
        col("anchor") != col(item_column)
    )
    return connected_components(
        edges.select(*alias_columns(a="anchor", b=item_column)).distinct()
    ).withColumnRenamed("node", item_column)


def compute_pagerank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute PageRank from uniform initial scores over distinct edges ``source``, ``target``, ``weight``.

    Returns each ``node`` with its ``weight_in``, ``weight_out`` and ``score``. A dangling node (one without
    outgoing edges) distributes its score evenly across all nodes.
    """
    edges = checkpoint(edges)
    endpoint_structs = [
        struct(*alias_columns(node="target", weight_in="weight", weight_out=lit(0))),
        struct(*alias_columns(node="source", weight_in=lit(0), weight_out="weight")),
    ]
    nodes = checkpoint(
        edges.select(inline(array(*endpoint_structs)))
        .groupBy("node")
        .agg(
            *alias_columns(weight_in=F.sum("weight_in"), weight_out=F.sum("weight_out"))
        )
    )
    num_nodes, score_bytes = nodes.agg(
        count("*"), coalesce_zero(F.sum(octet_length("node") + 8))
    ).first()
    out_weights = nodes.select(col("node").alias("source"), "weight_out")
    transitions = checkpoint(
        skew_join_aggregate(edges, out_weights, ["source"]).select(
            *alias_columns(
                node="source",
                target="target",
                share=damping * col("weight") / col("weight_out"),
            )
        )
    )

    # Scores always sum to 1, so each is the node's incoming contributions plus a uniform share of the remainder.
    contributions = nodes.select("node", lit(0.0).alias("received")).limit(0)
    base_score = 1 / max(num_nodes, 1)
    for _ in range(iterations if num_nodes else 0):
        if fits_broadcast(score_bytes):
            scored_edges = transitions.join(broadcast(contributions), "node", "left")
        else:
            scored_edges = skew_join_aggregate(
                transitions, contributions, ["node"], "left"
            )
        contribution_sum = F.sum(
            (coalesce_zero("received") + base_score) * col("share")
        ).alias("received")
        contributions = checkpoint(
            scored_edges.rollup("target")
            .agg(contribution_sum)
            .withColumnRenamed("target", "node")
        )
        (grand_total,) = contributions.where(isnull("node")).collect()
        base_score = (1 - grand_total.received) / num_nodes
    score = (coalesce_zero("received") + base_score).alias("score")
    return nodes.join(contributions, "node", "left").select(
        "node", "weight_in", "weight_out", score
    )


def _extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend each ``is_new`` path by one edge and keep the cheapest per node pair; ties keep the existing path."""
    cost = col("cost")
    is_extended = col("extended")
    extension_flags = when(col("is_new"), lit([False, True])).otherwise(lit([False]))
    candidate_paths = look_up(
        paths.withColumn("extended", explode(extension_flags)),
        next_edges,
        ["target", "extended"],
    ).withColumns(
        {
            "target": coalesce("next_target", "target"),
            "cost": coalesce(
                (cost + col("next_cost")).cast(paths.schema["cost"].dataType), cost
            ),
        }
    )
    is_new = ~F.min(cost).eqNullSafe(F.min(when(~is_extended, cost)))
    # All extended paths have the same number of legs, so any of them gives the new leg count.
    existing_legs = F.min(when(~is_extended, col("legs")))
    new_legs = F.min(when(is_extended, col("legs") + 1))
    return (
        candidate_paths.where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(
            *alias_columns(
                cost=F.min(cost),
                legs=when(is_new, new_legs).otherwise(existing_legs),
                is_new=is_new,
            )
        )
    )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to each reachable ``target``, over any number of edges.

    ``edges`` must be distinct, with no self-loops and exact, non-negative costs. ``legs`` is the fewest edges
    on a minimum-cost path, and ``direct_cost`` is the cost of the direct edge, if any. Paths are
    partitioned by source, so extending them needs no shuffle as long as the edges can be broadcast.
    """
    edges = materialize(edges.select("source", "target", "cost"))
    next_edges = edges.select(
        *alias_columns(
            target="source", extended=lit(True), next_target="target", next_cost="cost"
        )
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.withColumns({"legs": lit(1), "is_new": lit(True)})
    while not paths.where("is_new").isEmpty():
        paths = paths.repartition(num_partitions, "source")
        for _ in range(HOPS_PER_CHECKPOINT):
            paths = _extend_paths(paths, next_edges)
        paths = checkpoint(paths)
    return look_up(
        paths.drop("is_new"),
        edges.withColumnRenamed("cost", "direct_cost"),
        ["source", "target"],
    )
