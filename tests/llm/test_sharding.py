"""Tests for sharding: balanced sizes, contiguous slots, and edge cuts checked against pairwise counts."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from laneledger.llm.queries import shard_manifest
from laneledger.llm.sharding import (
    NO_SHARD,
    MoveRequests,
    PropagationConfig,
    compute_admission_rates,
    assign_shards,
    count_shard_edges,
    write_shards,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    sort_rows,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

GROUP_SIZES = [2] * 60 + [3] * 20 + [10] * 5 + [40] + [1] * 530
DOCS_WITH_DUPLICATES = [
    *enumerate(
        f"text {group}" for group, size in enumerate(GROUP_SIZES) for _ in range(size)
    )
]


def count_cross_shard_pairs(keys_and_shards):
    """Count the pairs of rows that share a key but are in different shards."""
    shards_by_key = defaultdict(list)
    for key, shard in keys_and_shards:
        shards_by_key[key].append(shard)
    return sum(
        left != right
        for shards in shards_by_key.values()
        for left, right in itertools.combinations(shards, 2)
    )


def count_rows_per_shard(result, num_shards):
    """Return each shard's row count after asserting that its slots are contiguous from zero."""
    counts = Counter(result["shard"].to_pylist())
    expected_slots = (
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    )
    assert collect_sorted_tuples(result, "shard", "slot") == sort_rows(expected_slots)
    return [counts[shard] for shard in range(num_shards)]


def test_propagation_colocates_duplicates_regardless_of_input_order(spark):
    baseline = assign_shards(
        documents(spark, DOCS_WITH_DUPLICATES),
        8,
        settings=PropagationConfig(max_rounds=0),
    ).toArrow()
    result, reordered_result = (
        assign_shards(documents(spark, *args), 8).toArrow()
        for args in [(DOCS_WITH_DUPLICATES, 3), (DOCS_WITH_DUPLICATES[::-1], 5)]
    )
    assert (
        count_rows_per_shard(baseline, 8)
        == count_rows_per_shard(result, 8)
        == [100] * 8
    )
    assert (
        count_cross_shard_pairs(collect_sorted_tuples(baseline, "text", "shard")) > 900
    )
    assert count_cross_shard_pairs(collect_sorted_tuples(result, "text", "shard")) == 0
    assert collect_sorted_tuples(result) == collect_sorted_tuples(reordered_result)


def test_skewed_key_is_concentrated_in_few_shards(spark):
    docs = [
        (doc_id, "same" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(1200)
    ]
    result = assign_shards(documents(spark, docs), 12).toArrow()
    assert count_rows_per_shard(result, 12) == [100] * 12
    skewed_key_counts = Counter(
        shard
        for text, shard in collect_sorted_tuples(result, "text", "shard")
        if text == "same"
    )
    assert sum(count for _, count in skewed_key_counts.most_common(4)) > 300


def test_full_shards_swap_documents_to_reduce_link_graph_edge_cut(spark):
    rng = random.Random(3)
    edges_by_doc = defaultdict(list)
    for edge in range(3000):
        src = rng.randrange(480)
        dst = (
            rng.randrange(480) if edge % 20 == 0 else src // 20 * 20 + rng.randrange(20)
        )
        edges_by_doc[src].append(edge)
        edges_by_doc[dst].append(edge)
    pages_df = table(
        spark, list(edges_by_doc.items()), doc_id=pa.int64(), edges=pa.list_(pa.int64())
    )
    result = assign_shards(
        pages_df, 4, col("edges"), settings=PropagationConfig(max_rounds=8)
    ).toArrow()
    assert count_rows_per_shard(result, 4) == [120] * 4
    # Random shard assignment would cut three quarters of the edges.
    assert (
        count_cross_shard_pairs(
            (edge, shard)
            for edges, shard in collect_sorted_tuples(result, "edges", "shard")
            for edge in edges
        )
        < 600
    )


def test_shard_edge_counts_match_brute_force(spark):
    rng = random.Random(4)
    internal_edges = Counter()
    cut_edges = Counter()
    rows = [
        (rng.randrange(4), rng.choices([None, *range(9)], k=rng.randrange(4)))
        for _ in range(90)
    ]
    for (left_shard, left_keys), (right_shard, right_keys) in itertools.combinations(
        rows, 2
    ):
        for shard in {left_shard, right_shard}:
            (internal_edges if left_shard == right_shard else cut_edges)[shard] += len(
                {*left_keys} & {*right_keys} - {None}
            )
    sharded_df = table(
        spark, [*rows, (7, None)], shard=pa.int32(), keys=pa.list_(pa.int64())
    )
    result_df = count_shard_edges(with_conflicting_columns(sharded_df), col("keys"))
    assert collect_sorted_tuples(result_df) == [
        (shard, internal_edges[shard], cut_edges[shard]) for shard in range(4)
    ]


def test_admission_rates_prioritize_highest_gain_and_account_for_outgoing_rows():
    # Both shards are full, so shard 0 can send only three rows, matching the three leaving shard 1.
    rows = [
        (0, 1, 3, 2),
        (0, 1, 0, 4),
        (0, NO_SHARD, 0, 4),
        (1, 0, 1, 3),
        (1, NO_SHARD, 0, 7),
    ]
    rates = compute_admission_rates(MoveRequests(*np.array(rows).T), np.array([10, 10]))
    assert (rates[1, 3], rates[1, 0], rates[0, 1]) == (1, 0.25, 1)


def test_shards_can_be_balanced_by_byte_size(spark):
    rng = random.Random(1)
    docs = [(doc_id, "x" * int(rng.paretovariate(2) * 30)) for doc_id in range(1500)]
    result = assign_shards(
        documents(spark, docs), 7, weight=length("text"), settings=PropagationConfig(3)
    ).toArrow()
    shard_bytes = Counter()
    for _, text, shard in collect_sorted_tuples(result, "doc_id", "text", "shard"):
        shard_bytes[shard] += len(text)
    assert sum(count_rows_per_shard(result, 7)) == 1500
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 7)
        <= max(len(text) for _, text in docs)
        for shard in range(7)
    )


def test_edge_case_and_duplicate_rows_are_sharded_and_written_in_slot_order(
    spark, tmp_path
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, docs)).withColumn(
            "SHARD", lit("old")
        ),
        3,
    )
    result = sharded_df.toArrow()
    assert_input_columns_preserved(result)
    assert (
        collect_sorted_tuples(result, "doc_id", "text"),
        count_rows_per_shard(result, 3),
    ) == (sort_rows(docs), [6, 5, 5])
    write_shards(sharded_df, tmp_path / "shards")
    for shard, count in enumerate([6, 5, 5]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(count)]


@pytest.mark.parametrize("docs", [[], [(1, "a"), (2, "a")]])
def test_fewer_rows_than_shards(spark, docs):
    counts = count_rows_per_shard(assign_shards(documents(spark, docs), 5).toArrow(), 5)
    assert sum(counts) == len(docs) and max(counts) <= 1


def test_shard_manifest_matches_sample_corpus(spark, medium_dir):
    result = shard_manifest(spark, medium_dir).toArrow()
    texts = dict(read_parquet_tuples(medium_dir, "documents", "doc_id", "text"))
    expected = (
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(result, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    assert set(collect_sorted_tuples(result, "law", "grown_shard")) == {("rows", None)}
    assert count_rows_per_shard(result, 40) == [len(texts) // 40] * 40
    assert (
        count_cross_shard_pairs(
            (texts[doc_id], shard)
            for doc_id, shard in collect_sorted_tuples(result, "doc_id", "shard")
        )
        == 0
    )
