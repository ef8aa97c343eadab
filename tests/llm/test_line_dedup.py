"""Tests for deduplication of repeated line sequences."""

import random

from laneledger.llm import queries
from laneledger.llm.line_dedup import remove_repeated_lines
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

RESULT_COLUMNS = ("doc_id", "text", "removed_lines")


def test_query_matches_brute_force(spark, small_dir):
    expected = sort_rows(
        brute_force.deduplicate_lines(
            read_parquet_tuples(small_dir, "documents", "doc_id", "text")
        )
    )
    assert (
        collect_sorted_tuples(
            queries.deduplicated_lines(spark, small_dir), *RESULT_COLUMNS
        )
        == expected
    )
    assert any(removed_lines for *_, removed_lines in expected)


def test_keeps_first_occurrence_and_merges_overlapping_windows(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\nb\nc\nd\ny\n", "x\ny\n", [1, 2, 3, 4]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "\n b\r\n\nc \nd\r\n\nw", "\n\nw", [1, 2, 3, 4]),
        (5, "p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-", [4, 5, 6]),
        (6, "s\ns\ns\ns\ns", "s", [1, 2, 3, 4]),
        (7, "\n\n\n\n\n\n", "\n\n\n\n\n\n", []),
        (None, "a\nb\nc", "", [0, 1, 2]),
        *((8, text, text, []) for text in EDGE_CASE_TEXTS),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    ).toArrow()
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == sort_rows(
        (doc_id, expected_text, removed_lines)
        for doc_id, _, expected_text, removed_lines in cases
    )
    assert_input_columns_preserved(result, "removed_lines")


def test_repetitive_and_long_texts_match_brute_force(spark):
    rng = random.Random(4)
    long_text = generate_text(1, 120_000, 3)
    texts = [
        "\n".join(rng.choices(["", " a", *"abcdefg"], k=rng.randint(0, 15)))
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *["one\nshared\npassage"] * 100,
                long_text,
                f"new\n{long_text}\nend",
            ]
        )
    )
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.deduplicate_lines(rows)
    )


def test_empty_table(spark):
    assert collect_sorted_tuples(remove_repeated_lines(documents(spark, []))) == []
