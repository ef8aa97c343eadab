"""Near-duplicate detection using bottom-k sketches and exact Jaccard similarity.

1. A single scan sketches every text. Texts with identical shingle sets are merged into one *node*.
2. The sketch values are inverted into posting lists. Near duplicates must share a minimum number of lists, so nodes
   that share fewer are pruned, and only a node's shortest lists need to be searched (prefix filtering). This skips
   the long lists caused by boilerplate without missing a match. Only the remaining *candidates* are shingled again
   to get their full sets.
3. Each candidate is compared with one *pivot*, the most typical node in its lists. This resolves most groups,
   regardless of size, with one comparison per member.
4. A pivot's candidates are split into two *families*: those that match it and those that do not. Nodes that share a
   list and may not be connected yet are compared in *tiles*, each made of two bounded blocks of family members.
   Tiles emit spanning edges rather than all matching pairs.
5. The connected components of the edges are the duplicate groups.

Every comparison first estimates the similarity from the union sketch, then verifies it on the full sets.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.llm import ragged
from laneledger.llm.frames import document_key, apply_text_udf, unpack_row, pack_row
from laneledger.llm.sketches import (
    SimilarityConfig,
    link_tile,
    compute_shingle_sets,
    sketch_texts,
)
from laneledger.operators.graph import connected_components
from laneledger.operators.joins import (
    is_broadcastable,
    skew_join_aggregate,
    look_up,
    prefilter_by_keys,
)
from laneledger.session import materialize
from laneledger.sources.key_filter import KeyBloomFilter

# Target number of shingles per block. Each set also adds a fixed overhead, which bounds the rows per block.
BLOCK_SHINGLES, SHINGLES_PER_ROW = 300_000, 250


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_text_udf(
        lambda texts: sketch_texts(texts, similarity),
        "n_shingles long, fingerprint binary, sketch array<long>",
    )
    sketches = docs.select(document_key(), sketch.alias("set"))
    # Materialize the generated ids so that a task retry cannot change them.
    return materialize(
        sketches.select("key", "set.*", monotonically_increasing_id().alias("node"))
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with the ``key`` of its first document."""
    aggregations = alias_columns(
        node=F.min("node"), key=F.min("key"), sketch=first("sketch")
    )
    return materialize(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(*aggregations)
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that meet the minimum overlap, with the prefix ``values`` that any match must intersect."""
    size = col("n_shingles")
    min_agreement = lit(similarity.least_agreement())
    min_set_overlap = ceil(size * similarity.threshold - 1e-6)
    # A set this small fits entirely in its sketch, as does any set that matches it.
    fits_in_sketch = ~similarity.reached(size, lit(similarity.sketch_size))
    min_overlap = (
        when(fits_in_sketch, min_set_overlap)
        .otherwise(least(min_set_overlap, min_agreement))
        .cast("int")
    )

    postings = nodes.select(
        "node", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    posting_counts = materialize(
        postings.groupBy("value")
        .agg(count("*").alias("length"))
        .where(col("length") > 1)
    )
    shortest_first = sort_array(collect_list(struct("length", "value")))
    return materialize(
        postings.join(posting_counts, "value")
        .groupBy("node", "needed")
        .agg(*alias_columns(shared=shortest_first, typicality=F.sum(log("length"))))
        .where(F.size("shared") >= col("needed"))
        .withColumn(
            "values", F.slice("shared.value", 1, F.size("shared") - col("needed") + 1)
        )
        .select("node", "typicality", "values")
    )


def _join_on_keys(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join text rows to a materialized key table, shuffling almost no unmatched text however large that table is."""
    return look_up(
        (
            df
            if is_broadcastable(lookup_df)
            else prefilter_by_keys(df, lookup_df.select("key"))
        ),
        lookup_df,
        "key",
        how,
    )


def _anti_join_on_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on ``key``. If ``keys`` is too large to broadcast, rows ruled out by a Bloom filter skip the shuffle."""
    if is_broadcastable(keys):
        return look_up(df, keys, "key", "left_anti")
    bloom_filter = KeyBloomFilter(keys)
    return (
        bloom_filter(df)
        .join(keys, "key", "left_anti")
        .unionByName(bloom_filter.others(df))
    )


def _compute_full_shingle_sets(
    docs: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    shingles = apply_text_udf(
        lambda texts: ragged.to_list_array(
            *compute_shingle_sets(texts, similarity.shingle_words)
        ),
        "array<long>",
    )
    candidate_keys = materialize(
        look_up(
            nodes.select("node", "key"), candidates.select("node"), "node", "left_semi"
        )
    )
    texts = _join_on_keys(docs.select(document_key(), "text"), candidate_keys, "inner")
    return materialize(
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .select("node", shingles.alias("shingles"))
    )


def _is_near_duplicate(
    one: Column, other: Column, similarity: SimilarityConfig
) -> Column:
    sketches = [
        F.slice(shingles, 1, similarity.sketch_size) for shingles in (one, other)
    ]
    union_sketch = F.slice(
        sort_array(array_union(*sketches)), 1, similarity.sketch_size
    )
    sketch_overlap = F.size(array_intersect(array_intersect(*sketches), union_sketch))
    is_likely_match = (
        sketch_overlap >= similarity.least_agreement()
    ) | similarity.reached(sketch_overlap, F.size(union_sketch))
    intersection_size = F.size(array_intersect(one, other)).cast("long")
    return is_likely_match & similarity.reached(
        intersection_size, F.size(one) - intersection_size + F.size(other)
    )


def _label_family_members(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's ``size``, ``family`` and ``label`` (its pivot if they match, otherwise its own node id)."""
    postings = candidates.select("node", "typicality", explode("values").alias("value"))
    top_node_per_value = postings.groupBy("value").agg(
        F.max(struct("typicality", "node")).alias("leader")
    )
    aggregations = alias_columns(
        pivot=F.max("leader")["node"], values=collect_list("value")
    )
    pivots = (
        skew_join_aggregate(postings, top_node_per_value, ["value"])
        .groupBy("node")
        .agg(*aggregations)
    )
    comparisons = (
        pivots.join(shingle_sets, "node")
        .join(
            shingle_sets.select(
                *alias_columns(pivot="node", pivot_shingles="shingles")
            ),
            "pivot",
        )
        .withColumn(
            "settled",
            _is_near_duplicate(col("shingles"), col("pivot_shingles"), similarity),
        )
    )
    return materialize(
        comparisons.select(
            "node",
            "values",
            "settled",
            *alias_columns(
                size=F.size("shingles").cast("long"),
                family=2 * col("pivot") + col("settled").cast("long"),
                label=when(col("settled"), col("pivot")).otherwise(col("node")),
            ),
        )
    )


def _find_cross_family_candidates(
    shingle_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members still to be compared with the families in ``others``, and their ``shareable`` shingle counts.

    A shingle unique to one candidate cannot be in any intersection. This bound lets texts that share
    only a template be pruned before any pairwise comparison.
    """
    postings = members.withColumn("value", explode("values")).drop("values")
    family_counts = postings.groupBy("value", col("family").alias("other")).count()
    needs_comparison = (col("other") != col("family")) | (
        ~col("settled") & (col("count") > 1)
    )
    candidates = materialize(
        postings.join(family_counts, "value")
        .where(needs_comparison)
        .groupBy("node", "family", "label", "size")
        .agg(collect_set("other").alias("others"))
    )
    unshared_counts = (
        look_up(shingle_sets, candidates.select("node"), "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*alias_columns(node=F.min("node"), holders=count("*")))
        .where(col("holders") == 1)
        .groupBy("node")
        .count()
    )
    shared_count = col("size") - coalesce("count", lit(0))
    return materialize(
        candidates.join(unshared_counts, "node", "left")
        .withColumn("shareable", shared_count)
        .drop("count")
    )


def _compute_tile_edges(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    eligible = candidates.where(similarity.reached(col("shareable"), col("size")))
    block_count = least(
        ceil(F.sum(col("size") + SHINGLES_PER_ROW) / block_shingles), count("*")
    )
    aggregations = alias_columns(
        blocks=block_count, least_size=F.min("size"), most_shareable=F.max("shareable")
    )
    family_stats = materialize(eligible.groupBy("family").agg(*aggregations))

    source_block = struct("family", pmod(xxhash64("node"), "blocks").alias("block"))
    max_overlap = least("shareable", "most_shareable")
    assignments = (
        look_up(eligible, family_stats.select("family", "blocks"), "family", "inner")
        .select(
            "node",
            "label",
            "size",
            "shareable",
            source_block.alias("home"),
            explode("others").alias("family"),
        )
        .transform(look_up, family_stats, "family", "inner")
        .where(
            similarity.reached(
                max_overlap, col("size") + col("least_size") - max_overlap
            )
        )
        .join(shingle_sets, "node")
        .withColumn("block", explode(sequence(lit(0).cast("long"), col("blocks") - 1)))
    )
    source_block = col("home")
    target_block = struct("family", "block")
    # In a single-block tile, each set is its own side of the comparison; in a two-block tile, each block is one side.
    side = when(source_block == target_block, col("node")).otherwise(
        (source_block < target_block).cast("long")
    )

    def compute_edges(tile: pa.Table) -> pa.Table:
        return link_tile(tile, similarity)

    tile_key = alias_columns(
        low=least(source_block, target_block), high=greatest(source_block, target_block)
    )
    tile_rows = assignments.select(
        *tile_key, side.alias("side"), "label", "shareable", "shingles"
    )
    return tile_rows.groupBy("low", "high").applyInArrow(
        compute_edges, "a long, b long"
    )


def _find_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the key of the ``first`` document in its group."""
    sketches = _compute_sketches(docs, similarity)
    nodes = _deduplicate_sets(sketches)
    candidates = _find_candidates(nodes, similarity)
    shingle_sets = _compute_full_shingle_sets(docs, nodes, candidates, similarity)
    members = _label_family_members(candidates, shingle_sets, similarity)
    pivot_edges = members.where(col("label") != col("node")).select(
        *alias_columns(a="label", b="node")
    )
    edges = pivot_edges.unionByName(
        _compute_tile_edges(
            _find_cross_family_candidates(shingle_sets, members),
            shingle_sets,
            similarity,
            block_shingles,
        )
    )

    components = materialize(
        connected_components(edges).join(nodes.select("node", "key"), "node")
    )
    representatives = components.groupBy("component").agg(F.min("key").alias("first"))
    node_representatives = skew_join_aggregate(
        components, representatives, ["component"]
    ).select("node", "first")
    set_representatives = nodes.join(node_representatives, "node", "left").select(
        "fingerprint", coalesce("first", "key").alias("first")
    )
    return sketches.join(set_representatives, "fingerprint", "left").select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle;
    a null text or one without words has no shingles and matches nothing. ``kept`` is true when ``doc_id`` equals
    ``component_id``. Rows with the same id are evaluated separately, and ``component_id`` is null only if every id in
    the group is null. Long texts are compared on all their shingles. Empty input gives empty output, and no other
    columns are read.
    """
    doc_id = col("key.doc_id")
    component_id = col("first.doc_id")
    return _find_group_representatives(docs, similarity, block_shingles).select(
        *alias_columns(
            doc_id=doc_id,
            n_shingles="n_shingles",
            component_id=component_id,
            kept=doc_id.eqNullSafe(component_id),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the minimum id in each group found by ``find_near_duplicate_groups``.

    Ties are broken by text hash, and arbitrarily among rows with the same id and text. All columns are preserved.
    """
    aggregations = alias_columns(
        stays=bool_or(col("key") == col("first")), repeated=count("*") > 1
    )
    key_flags = (
        _find_group_representatives(docs, similarity, block_shingles)
        .groupBy("key")
        .agg(*aggregations)
    )
    # Join the texts only with the affected keys: documents to drop, and the rare ones that appear more than once.
    affected_keys = materialize(key_flags.where(~col("stays") | col("repeated")))
    duplicate_keys = materialize(affected_keys.where("stays").select("key"))
    keyed_docs = docs.select(pack_row(), document_key())
    deduplicated = _join_on_keys(
        keyed_docs, duplicate_keys, "left_semi"
    ).dropDuplicates(["key"])
    return unpack_row(
        _anti_join_on_keys(keyed_docs, affected_keys.select("key")).unionByName(
            deduplicated
        )
    )
