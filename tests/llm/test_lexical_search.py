"""Tests for ranked lexical search against brute-force scoring of every document-item pair."""

import random

import pyarrow as pa
import pytest

from laneledger.llm.lexical_search import RankingConfig, build_term_bags, rank_documents
from laneledger.llm.queries import BEST_DOCUMENTS_SQL, best_documents
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_term_bags_contain_only_query_terms_in_canonical_order():
    texts = pa.array(["Red fox, red HEN", "hen red wolf red", "red hen", None])
    bags = build_term_bags(texts, pa.array([b"red", b"hen"])).to_pylist()
    assert bags[0] == bags[1] != bags[2]
    assert (bags[0]["n_terms"], bags[3]) == (4, {"n_terms": 0, "bag": b""})


@pytest.mark.parametrize("block_bytes", [700, 1_000_000])
def test_ranking_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    short_texts = [
        " ".join(rng.choices("abcdefg", k=rng.randint(1, 4))) for _ in range(600)
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *short_texts,
                *(generate_text(seed, 20 * seed + 1) for seed in range(40)),
            ]
        )
    ]
    docs += [(None, "x"), (3, "x"), (None, "a b")]
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                "a",
                "a A b",
                "g f e",
                "nowhere",
                generate_text(3, 30),
            ]
        )
    ]
    items += [(6, "a"), (6, "c"), (None, "d")]
    ranked_df = rank_documents(
        with_conflicting_columns(documents(spark, docs, 5)),
        with_conflicting_columns(benchmark(spark, items)),
        block_bytes=block_bytes,
    )
    assert collect_sorted_tuples(ranked_df) == sort_rows(
        brute_force.best_documents(docs, items)
    )


@pytest.mark.parametrize("vocabulary_bytes, is_one_scan", [(10_000, True), (1, False)])
def test_blocks_share_one_scan_when_vocabulary_fits_size_limit(
    spark, vocabulary_bytes, is_one_scan
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = [(seed, generate_text(seed, 30)) for seed in range(40)]
    items = [(seed, generate_text(seed, 5)) for seed in range(4)]
    corpus_df = documents(spark, docs, 1)
    corpus_df = corpus_df.mapInArrow(count_scanned_rows, corpus_df.schema)
    ranked_df = rank_documents(
        corpus_df,
        benchmark(spark, items),
        block_bytes=200,
        vocabulary_bytes=vocabulary_bytes,
    )
    assert collect_sorted_tuples(ranked_df) == sort_rows(
        brute_force.best_documents(docs, items)
    )
    assert (rows_scanned.value == len(docs)) == is_one_scan


def test_breaks_score_ties_by_ascending_doc_id(spark):
    docs = [
        (doc_id, ["red x", "hen y", "other z"][doc_id % 3]) for doc_id in range(3000)
    ]
    ranked_rows = collect_sorted_tuples(
        rank_documents(
            documents(spark, docs),
            benchmark(spark, [(1, "red hen")]),
            RankingConfig(top=5),
        )
    )
    assert [row[1:3] for row in ranked_rows] == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 6)]
    assert len({row[3] for row in ranked_rows}) == 1


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_rows(spark, docs, items):
    assert (
        rank_documents(documents(spark, docs), benchmark(spark, items)).collect() == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    result = best_documents(spark, small_dir).toArrow()
    assert result.num_rows
    assert_matches_sql(result, BEST_DOCUMENTS_SQL, small_dir)
