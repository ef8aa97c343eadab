"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from laneledger.llm import near_dedup, queries, ragged
from laneledger.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from laneledger.llm.sketches import (
    SimilarityConfig,
    link_tile,
    compute_shingle_sets,
    count_sketch_overlap,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.randrange(50)}"]
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force.near_duplicate_groups(
        read_parquet_tuples(small_dir, "documents", "doc_id", "text"), 3, 0.85
    )
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, small_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(SimilarityConfig(3, 0.85), 4000), (SimilarityConfig(), 300_000)],
)
def test_clusters_chains_templates_and_edge_cases_match_brute_force(
    spark, similarity, block_shingles
):
    rng = random.Random(6)
    template = generate_text(0, 90)
    long_text = generate_text(1, 60_000)
    clustered_texts = [
        apply_random_edits(
            rng, generate_text(size, size), rng.randint(0, size // 20 + 1)
        )
        for size in (12, 45, 70, 200) * 50
    ]
    chained_texts = [
        make_numbered_words(start, start + 100) for start in range(0, 200, 5)
    ]
    templated_texts = [
        f"{template} {generate_text(100 + seed, seed)}" for seed in range(1, 40)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "A\tB",
        "a b c",
        "ä b",
        "Ä b",
        long_text,
        apply_random_edits(rng, long_text, 99),
    ]
    texts = [*clustered_texts, *chained_texts, *templated_texts, *edge_cases]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    expected = sort_rows(brute_force.near_duplicate_groups(rows, *similarity[:2]))
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(
                documents(spark, rows), similarity, block_shingles
            )
        )
        == expected
    )
    assert 30 < len({row[2] for row in expected}) < 200


def test_threshold_is_inclusive_and_null_ids_sort_last(spark):
    spans = [(0, 102), (0, 87), (1000, 1102), (1000, 1086), (2000, 2022), (2000, 2019)]
    rows = [
        *enumerate(make_numbered_words(*span) for span in spans),
        (None, make_numbered_words(0, 102)),
        (None, "alone"),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 0.85))
    ) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
        (4, 20, 4, True),
        (5, 17, 4, False),
        (None, 1, None, True),
        (None, 100, 0, False),
    ]


def test_large_duplicate_and_template_groups_skip_tile_comparison(spark, monkeypatch):
    def fail_if_called(tile, similarity):
        raise AssertionError("A tile was compared")

    monkeypatch.setattr(near_dedup, "link_tile", fail_if_called)
    rng = random.Random(8)
    original = generate_text(1, 300)
    template = generate_text(2, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)] + [
        original
    ] * 600
    texts += [f"{template} {generate_text(seed, 40)}" for seed in range(10, 610)]
    groups_df = find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert dict(collect_sorted_tuples(groups_df, "doc_id", "component_id")) == {
        n: 0 if n < 1200 else n for n in range(1800)
    }


def test_sketch_overlap_uses_bottom_k_of_union():
    candidates = np.array([[1, 2, 5, 9], [6, 7, 8, 9], [1, 99, 99, 99]])
    assert np.array(
        count_sketch_overlap(np.array([1, 3, 5, 9]), candidates, 99)
    ).T.tolist() == [[2, 4], [0, 4], [1, 4]]
    assert np.array(
        count_sketch_overlap(np.array([1, 3, 99, 99]), candidates[2:], 99)
    ).T.tolist() == [[1, 2]]
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.3, sketch_size=8).least_agreement()


def test_link_tile_returns_spanning_edges_instead_of_all_pairs():
    shingles, offsets = compute_shingle_sets(
        pa.array([make_numbered_words(0, stop) for stop in range(200, 230)]), 5
    )
    row_ids = np.arange(30)
    shingle_sets = ragged.to_list_array(shingles, offsets)
    tile = pa.table(
        {
            "side": row_ids,
            "label": row_ids,
            "shareable": np.diff(offsets),
            "shingles": shingle_sets,
        }
    )
    assert link_tile(tile, SimilarityConfig()).num_rows == 29


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (1, "other"),
        (None, text),
        (3, None),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == sort_rows(
        [(1, f"{text} more"), (1, "other"), (3, None), (4, None)]
    )
    assert_input_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert collect_sorted_tuples(find_near_duplicate_groups(documents(spark, []))) == []
