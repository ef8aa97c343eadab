"""Tests that encoding, sequence packing and token files exactly reproduce the tokenizer's output."""

import heapq
import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from laneledger.llm import encoders, packing, queries
from laneledger.llm.encoders import TextEncoder, CachedWordEncoder, create_encoder
from laneledger.llm.huffman import HuffmanCode, compute_code_lengths
from laneledger.llm.packing import pack_sequences, explode_sequence_pieces
from laneledger.llm.token_files import read_token_files, write_token_files
from laneledger.llm.tokens import tokenizer_path
from tests.llm.brute_force import pack_token_ids, checksum, encode_text
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_parquet_tuples,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    *"aZéÉß×'st.,!\"1 \n\u00a0\u0301\u0345Σİ\x1f",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENT_STRATEGY = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def word_encoder():
    return create_encoder(Path(tokenizer_path(BY_WORD)).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def corpus_ids(small_dir):
    return {
        doc_id: encode_text(text)
        for doc_id, text in sorted(
            read_parquet_tuples(small_dir, "documents", "doc_id", "text")
        )
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY, max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    assert type(word_encoder) is CachedWordEncoder
    ids, offsets = word_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text)[:-1] for text in texts
    ]


def test_frequent_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "SLOT_BITS", 3)
    monkeypatch.setattr(encoders, "REMEMBERED_IDS", 500)
    encoder = CachedWordEncoder(
        Path(tokenizer_path(BY_WORD)).read_text(encoding="utf-8")
    )
    words_near_key_size = " ".join(
        "a" * length + suffix
        for length in range(21, 26)
        for suffix in ("", "b", "\x00")
    )
    for text in (
        f"{generate_text(seed, 80)} {words_near_key_size}" for seed in range(10)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text)[:-1]
        assert len(encoder.memory.ids) <= 1000


def test_whitespace_preserving_tokenizer_uses_full_text_encoder():
    assert (
        type(create_encoder(Path(tokenizer_path(BY_BYTE)).read_text(encoding="utf-8")))
        is TextEncoder
    )


def test_packed_pieces_cover_each_token_once_and_fill_sequences(
    spark, small_dir, corpus_ids
):
    pieces = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position = 0
    tokens_seen = dict.fromkeys(corpus_ids, 0)
    for doc_id, start, length, crc, doc_tokens, sequence_id, offset in pieces:
        ids = corpus_ids[doc_id]
        assert (start, crc, doc_tokens) == (
            tokens_seen[doc_id],
            checksum(ids[start : start + length]),
            len(ids),
        )
        assert (
            divmod(position, 4096) == (sequence_id, offset)
            and 0 < length <= 4096 - offset
        )
        position, tokens_seen[doc_id] = position + length, start + length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in corpus_ids.items()}


@pytest.mark.parametrize("name, end_id", [(BY_WORD, 2), (BY_BYTE, 70_000)])
def test_packing_preserves_edge_case_rows_across_partitions_and_slices(
    spark, monkeypatch, name, end_id
):
    monkeypatch.setattr(packing, "SLICE_BYTES", 100)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(1, 30))]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, partitions=5))
    sequences_df = pack_sequences(
        docs_df, tokenizer_path(name), end_id, length=50, pad_id=9
    )
    reassembled_docs = []
    for piece in (
        explode_sequence_pieces(sequences_df).orderBy("sequence_id", "offset").collect()
    ):
        reassembled_docs.append(
            (
                piece.doc_id,
                (reassembled_docs.pop()[1] if piece.start else b"") + piece.ids,
            )
        )
    assert sort_rows(reassembled_docs) == sort_rows(
        (doc_id, pack_token_ids(encode_text(text, name, end_id)))
        for doc_id, text in rows
    )
    *full_sequences, last_sequence = sorted(
        collect_sorted_tuples(sequences_df, "sequence_id", "n_tokens")
    )
    assert full_sequences == [
        (sequence_id, 50) for sequence_id in range(last_sequence[0])
    ]


@pytest.mark.parametrize("text, padding", [("a a", 9), ("a a a", 0), ("a " * 11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    sequences_df = pack_sequences(
        documents(spark, [(1, text)], 1),
        tokenizer_path(BY_WORD),
        2,
        length=12,
        pad_id=300,
    )
    assert collect_sorted_tuples(sequences_df, "ids") == [
        (pack_token_ids(encode_text(text) + [300] * padding),)
    ]


def count_huffman_bits(counts):
    heap, bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        bits += merged
    return bits


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6))
def test_code_lengths_are_optimal_within_length_limit(counts):
    counts = np.array(counts)
    valid_lengths = (
        lengths
        for lengths in itertools.product((1, 2, 3), repeat=len(counts))
        if sum(8 >> n for n in lengths) <= 8
    )
    assert counts @ compute_code_lengths(counts, 3) == min(
        counts @ lengths for lengths in valid_lengths
    )
    assert counts @ compute_code_lengths(counts, 20) == count_huffman_bits(counts)


def test_huffman_codes_are_canonical_and_written_msb_first():
    payload, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )
    with pytest.raises(ValueError, match="5 ids cannot"):
        compute_code_lengths(np.ones(5, int), 2)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(6, 18),
    st.integers(1, 9),
    st.booleans(),
)
def test_each_checkpoint_decodes_independently(ids, max_bits, interval, skewed):
    ids = np.array(ids)
    code = HuffmanCode(
        compute_code_lengths(
            2 ** np.arange(40) if skewed else np.bincount(ids), max_bits
        )
    )
    payload, checkpoints = code.encode(ids, interval)
    segments = np.split(ids, range(interval, len(ids), interval))[::-1]
    decoded = code.decode(
        np.frombuffer(payload, np.uint8),
        checkpoints[::-1],
        np.array([len(segment) for segment in segments]),
    )
    assert decoded.tolist() == np.concatenate(segments).tolist()


def test_token_files_store_corpus_token_ids_in_order(
    spark, small_dir, corpus_ids, tmp_path
):
    starts = [0, *itertools.accumulate(map(len, corpus_ids.values()))]
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for start, (doc_id, ids) in zip(starts, corpus_ids.items())
    ]
    assert collect_sorted_tuples(
        queries.token_file_contents(spark, small_dir, str(tmp_path))
    ) == sort_rows(expected)
    counts = np.unique(np.concatenate(list(corpus_ids.values())), return_counts=True)[1]
    payloads = pq.read_table(tmp_path / "blocks")["payload"].to_pylist()
    assert 8 * sum(map(len, payloads)) < 1.001 * count_huffman_bits(counts)


def test_multipart_token_files_round_trip_edge_cases_and_detect_corruption(
    spark, spark_settings, tmp_path
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(20))]
        ),
        *[(27, "a copy")] * 15,
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_dir = tmp_path / "sound"
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs_df,
            output_dir,
            tokenizer_path(BY_WORD),
            2,
            max_bits=11,
            block_tokens=300,
        )
    starts = [0, *itertools.accumulate(len(encode_text(text)) for _, text in rows)]
    expected = [
        (doc_id, start, pack_token_ids(encode_text(text)))
        for start, (doc_id, text) in zip(starts, rows)
    ]
    assert collect_sorted_tuples(
        read_token_files(spark, output_dir), "doc_id", "start", "ids"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(
        read_token_files(spark, output_dir, range(starts[11] - 1, starts[12])), "doc_id"
    ) == [(10,), (11,)]
    assert pq.read_table(output_dir / "parts").num_rows > 4

    for subdir in ("code", "blocks", "parts"):
        arrow_table = pq.read_table(output_dir / subdir)
        if subdir == "blocks":
            arrow_table = arrow_table.drop_columns("payload").append_column(
                "payload", arrow_table["payload"][::-1]
            )
        pq.write_to_dataset(arrow_table, tmp_path / "damaged" / subdir)
    with pytest.raises(PySparkException, match="is damaged"):
        read_token_files(spark, tmp_path / "damaged").collect()


def test_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            pack_sequences(documents(spark, []), tokenizer_path(BY_WORD), 2)
        )
        == []
    )
    write_token_files(documents(spark, []), tmp_path, tokenizer_path(BY_WORD), 2)
    assert collect_sorted_tuples(read_token_files(spark, tmp_path)) == []
