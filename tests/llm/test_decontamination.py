"""Tests for benchmark decontamination against brute-force and hand-computed results."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from laneledger.llm import decontamination, queries
from laneledger.llm.decontamination import (
    MatchConfig,
    build_benchmark_windows,
    find_contamination,
    build_prefix_index,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_query_matches_brute_force(spark, small_dir):
    docs = read_parquet_tuples(small_dir, "documents", "doc_id", "text")
    items = read_parquet_tuples(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hit_words, item_ids in brute_force.contamination(docs, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_words),
                len(item_ids),
                digest,
                bool(hit_words) and 20 * len(hit_words) >= n_words,
            )
        )
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, small_dir)
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("limit", [2**20, 250])
def test_small_vocabulary_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(3)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [
        *((i % 15, make_random_text(rng.randint(4, 9))) for i in range(20)),
        (None, "q"),
        (30, None),
        (31, "?"),
    ]
    items += [(32, "x y"), (33, "X, y!"), items[0]]
    docs = [
        *enumerate(
            [
                *(make_random_text(rng.randint(0, 40)) for _ in range(80)),
                *EDGE_CASE_TEXTS,
                "q x y",
                "y q x",
            ]
        ),
        (None, "q"),
    ]
    docs.append(docs[0])
    result_df = find_contamination(
        documents(spark, docs),
        benchmark(spark, items),
        MatchConfig(6),
        broadcast_bytes=limit,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.contamination(docs, items, 6)
    )


def test_contamination_requires_five_percent_overlap_and_full_window_match(spark):
    item_words = generate_text(1, 20).split()
    passage = " ".join(item_words[2:15]).upper()
    partial_window = " ".join(item_words[:12])
    texts = [
        f"{generate_text(2, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        partial_window,
        " ".join(item_words[12:]),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), (4, f"{generate_text(3, 400_000)} {passage}")], 1
        )
    )
    result = find_contamination(
        docs_df, benchmark(spark, [(7, " ".join(item_words))])
    ).toArrow()
    assert collect_sorted_tuples(
        result, "doc_id", "n_hit", "item_ids", "contaminated"
    ) == [
        (0, 13, [7], True),
        (1, 13, [7], False),
        (2, 0, [], False),
        (3, 0, [], False),
        (4, 13, [7], False),
    ]
    assert_input_columns_preserved(result, "n_words")


def test_prefix_index_uses_rarest_shingle_in_corpus(spark):
    config = MatchConfig(window_words=6)
    windows = build_benchmark_windows(
        pa.table({"item_id": [1], "text": ["a b c d e f"]}), config
    )
    _, prefixes = build_prefix_index(
        documents(spark, [(1, "a b c d"), (2, "d e f a b c d e f")]), windows, config
    )
    assert prefixes.offsets.tolist() == [2]


def test_non_broadcast_path_does_not_materialize_document_text(
    spark, tiny_dir, monkeypatch
):
    docs_df, items_df = (
        queries.read_table(spark, tiny_dir, name) for name in ("documents", "benchmark")
    )
    written_dfs = []
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    result = find_contamination(
        with_conflicting_columns(docs_df), items_df, broadcast_bytes=0
    ).toArrow()
    assert (
        sum(set(docs_df.inputFiles()) <= set(df.inputFiles()) for df in written_dfs)
        == 2
    )
    assert not any({"text", "row", "words"} & set(df.columns) for df in written_dfs)
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == collect_sorted_tuples(
        find_contamination(docs_df, items_df), *RESULT_COLUMNS
    )
    assert_input_columns_preserved(result, "n_words")


@pytest.mark.parametrize("limit", [2**20, 0])
def test_lower_containment_threshold_tolerates_one_word_substitution(spark, limit):
    item_words = [f"w{i}" for i in range(13)]
    edit_positions = [*({i} for i in range(13)), {3, 9}]
    edited_texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in edit_positions
    ]
    docs_df = documents(spark, enumerate(edited_texts))
    items_df = benchmark(spark, [(1, " ".join(item_words))])
    result_df = find_contamination(
        docs_df, items_df, MatchConfig(min_containment=0.7), broadcast_bytes=limit
    )
    assert dict(collect_sorted_tuples(result_df, "doc_id", "n_hit")) == {
        **dict.fromkeys(range(13), 13),
        13: 0,
    }


def test_empty_tables(spark):
    assert (
        collect_sorted_tuples(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        *RESULT_COLUMNS,
    ) == [(1, 2, [], [])]
