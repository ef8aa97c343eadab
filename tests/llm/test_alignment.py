"""Tests for cross-tokenizer alignment against a reference that encodes full texts and compares bytes."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, posexplode

from laneledger.llm.alignment import (
    align_tokens,
    groups_digest,
    count_token_pairs,
    score_links,
    token_groups,
    token_links,
)
from laneledger.llm.queries import ALIGNED_TOKENIZERS, token_alignments
from laneledger.llm.token_pairs import PairEncoder
from laneledger.llm.tokens import tokenizer_path
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TOKENIZER_PATHS = [tokenizer_path(name) for name in ALIGNED_TOKENIZERS]

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a space mark ▁ reads as a space",
    "<s> </s> <unk> <0x41>",
    "  indented\n\n    code()  ",
    " ",
    "unbelievably 12345 antidisestablishmentarianism",
    *(generate_text(seed, 80, per_line=9) for seed in range(4)),
]
DOCS = [*enumerate(TEXTS), (3, "x"), (None, "x y"), (50, TEXTS[-1])]


@pytest.fixture(scope="module")
def encoder():
    with open(TOKENIZER_PATHS[0], encoding="utf-8") as tokenizer_file, open(
        TOKENIZER_PATHS[1], "rb"
    ) as model_file:
        return PairEncoder(tokenizer_file.read(), model_file.read())


@pytest.fixture(scope="module")
def aligned(spark):
    return align_tokens(
        with_conflicting_columns(documents(spark, DOCS)), *TOKENIZER_PATHS
    )


TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u3000",
        "\x00",
        "▁",
        "'s",
        "the",
        "é",
        "7",
        ".",
        "x" * 23,
    ]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.booleans(),
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts, by_word):
    encoder.by_word = by_word
    encodings = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        actual = tuple(
            encoding.ids[encoding.bounds[i] : encoding.bounds[i + 1]].tolist()
            for encoding in encodings
        )
        assert actual == brute_force.alignment(text)[:2]


def test_groups_and_links_match_byte_level_reference(aligned):
    expected = []
    for doc_id, text in DOCS:
        groups, links = brute_force.alignment(text)[2:]
        expected.append(
            (
                doc_id,
                *([{"a": a, "b": b} for a, b in pairs] for pairs in (groups, links)),
            )
        )
    actual_df = aligned.rows.select(
        "doc_id",
        token_groups(aligned).alias("groups"),
        token_links(aligned).alias("links"),
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(expected)
    assert any(
        min(map(len, group.values())) > 1
        for _, groups, _ in expected
        for group in groups
    )


@pytest.mark.parametrize("common_pairs", [0, 20, 1_000_000])
def test_scores_are_independent_of_broadcast_pair_count(aligned, common_pairs):
    actual_df = score_links(
        aligned,
        count_token_pairs(aligned),
        groups_digest(aligned),
        common_pairs=common_pairs,
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(
        brute_force.summarize_alignments(DOCS)
    )


def test_texts_that_do_not_round_trip_have_empty_alignments(spark):
    # The invalid UTF-8 byte is synthetic test data.
    texts = array(*map(lit, [None, "", "a▁b"]), lit(b"a \xff b").cast("string"))
    empty_alignments = align_tokens(
        spark.range(1).select(posexplode(texts).alias("doc_id", "text")),
        *TOKENIZER_PATHS,
    )
    actual_df = score_links(
        empty_alignments,
        count_token_pairs(empty_alignments),
        groups_digest(empty_alignments),
    )
    assert collect_sorted_tuples(actual_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(4)
    ]


def test_empty_input_returns_no_alignments(spark):
    empty_alignments = align_tokens(documents(spark, []), *TOKENIZER_PATHS)
    assert (
        score_links(empty_alignments, count_token_pairs(empty_alignments)).collect()
        == []
    )


def test_query_matches_reference_on_sample_corpus(spark, tiny_dir):
    expected = brute_force.summarize_alignments(
        read_parquet_tuples(tiny_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(token_alignments(spark, tiny_dir)) == sort_rows(
        expected
    )
