"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles at fixed offsets. A passage that contains ``m`` of a
window's ``n`` shingles must contain at least one of any ``n - m + 1`` of them, so only that many (the prefix) are
needed as join keys. The rarest shingles make the most selective prefix (Chaudhuri et al., 2006; Xiao et al., 2008).
The documents are scanned twice:

1. Count the benchmark's shingles across all documents, and index each window by its rarest shingles.
2. Join each document's shingles with that index. Each match gives a candidate window position, which is dropped if
   the window would extend past either end of the document, and otherwise verified word by word.

The index is broadcast, so no text is shuffled. For benchmarks too large to broadcast, see ``window_join``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, octet_length, size, sort_array
from pyspark.sql.types import DataType

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.llm import ragged
from laneledger.llm.frames import (
    broadcast_record,
    apply_text_udf,
    iter_text_slices,
    unpack_row,
    pack_row,
)
from laneledger.llm.window_join import find_matches_by_join, text_key, extract_words
from laneledger.llm.words import (
    NOT_ALPHANUMERIC,
    shingle_hashes,
    split_words,
    make_translation_table,
)
from laneledger.sources.key_filter import KeyBloomFilter

WORD_RULE = make_translation_table(NOT_ALPHANUMERIC, fold_case=True)
CANDIDATES_AT_ONCE = 100_000

# Sentinel word ids for out-of-vocabulary words and for the padding at the end of a short window.
UNKNOWN, NO_WORD = 0, -1


class MatchConfig(NamedTuple):
    """Match settings. A window matches when at least ``min_containment`` of its shingles appear at their offsets."""

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0

    def widths(self, lengths: np.ndarray) -> np.ndarray:
        """Return the shingle width, in words, for each window length."""
        return np.minimum(lengths, self.shingle_words)

    def shingles(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - self.widths(lengths) + 1

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.ceil(self.shingles(lengths) * self.min_containment - 1e-9), 1
        ).astype(np.int64)


class BenchmarkWindows(NamedTuple):
    """The distinct windows of a benchmark, one per row, and the items that contain each window.

    Word ids are 1-based indices into ``vocabulary``.
    """

    vocabulary: pa.BinaryArray
    words: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray


class Tokens(NamedTuple):
    """Sorted shingle hashes to search for in documents, and the distinct shingle widths."""

    vocabulary: pa.BinaryArray
    widths: np.ndarray
    hashes: np.ndarray


class PrefixIndex(NamedTuple):
    """Inverted index: entries ``bounds[i]:bounds[i + 1]`` hold the windows and offsets of prefix token ``i``."""

    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def build_benchmark_windows(items: pa.Table, config: MatchConfig) -> BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), WORD_RULE)
    lengths = np.minimum(words.counts(), config.window_words)
    windows_per_item = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    row_idx = np.repeat(np.arange(len(lengths)), windows_per_item)
    padded = np.append(words.codes + 1, np.full(config.window_words, NO_WORD, np.int32))
    sliding_windows = np.lib.stride_tricks.sliding_window_view(
        padded, config.window_words
    )
    windows = sliding_windows[ragged.concat_ranges(words.bounds[:-1], windows_per_item)]
    windows[np.arange(config.window_words) >= lengths[row_idx, None]] = NO_WORD
    windows, window_idx = np.unique(windows, axis=0, return_inverse=True)

    ids = items["item_id"].combine_chunks().dictionary_encode()
    item_idx = ids.indices.fill_null(-1).to_numpy()[row_idx]
    id_count = max(len(ids.dictionary), 1)
    window_idx, item_idx = np.divmod(
        ragged.distinct((window_idx * id_count + item_idx)[item_idx >= 0]), id_count
    )
    item_bounds = np.searchsorted(window_idx, np.arange(len(windows) + 1))
    return BenchmarkWindows(
        words.spellings,
        windows,
        (windows != NO_WORD).sum(axis=1),
        ids.dictionary,
        item_idx,
        item_bounds,
    )


def _hash_window_shingles(
    windows: BenchmarkWindows, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hash at each offset of each window, and a mask of the valid offsets."""
    flat_words = np.append(windows.words, np.full(config.shingle_words, NO_WORD))
    hashes = np.zeros(windows.words.shape, np.uint64)
    widths = config.widths(windows.lengths)
    for width in ragged.distinct(widths):
        hashes[widths == width] = shingle_hashes(flat_words, width)[
            : hashes.size
        ].reshape(hashes.shape)[widths == width]
    return (
        hashes,
        np.arange(config.window_words) < config.shingles(windows.lengths)[:, None],
    )


def _encode_words(
    texts: pa.Array, vocabulary: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WORD_RULE)
    word_ids = (
        pc.index_in(words.spellings, value_set=vocabulary)
        .fill_null(UNKNOWN - 1)
        .to_numpy()
        + 1
    )
    return word_ids[words.codes], words.bounds


def _find_tokens(
    words: np.ndarray, bounds: np.ndarray, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and token index of every token occurrence in the texts."""
    remaining_words = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    positions = [np.zeros(0, np.int64)]
    token_idx = [np.zeros(0, np.int64)]
    for width in tokens.widths:
        starts = np.flatnonzero(remaining_words >= width)
        for offset in range(width):
            starts = starts[words[starts + offset] != UNKNOWN]
        hashes = shingle_hashes(words, width)[starts]
        candidate_idx = np.minimum(
            np.searchsorted(tokens.hashes, hashes), len(tokens.hashes) - 1
        )
        is_match = tokens.hashes[candidate_idx] == hashes
        positions.append(starts[is_match])
        token_idx.append(candidate_idx[is_match])
    return np.concatenate(positions), np.concatenate(token_idx)


def _count_corpus_tokens(docs: DataFrame, tokens: Tokens) -> np.ndarray:
    """Count the occurrences of each token across all documents."""
    get_tokens = broadcast_record(docs.sparkSession, tokens)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        target_tokens = get_tokens()
        counts = np.zeros(len(target_tokens.hashes), np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                _, token_idx = _find_tokens(
                    *_encode_words(batch["text"][text_slice], target_tokens.vocabulary),
                    target_tokens,
                )
                np.add.at(counts, token_idx, 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen, "uses": counts[seen]})

    totals = (
        docs.select("text")
        .mapInArrow(count_partition_tokens, "token long, uses long")
        .groupBy("token")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(len(tokens.hashes), np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def build_prefix_index(
    docs: DataFrame, windows: BenchmarkWindows, config: MatchConfig
) -> tuple[Tokens, PrefixIndex]:
    """Index each window by its prefix shingles: the rarest in ``docs``, with ties broken by benchmark frequency."""
    window_hashes, is_valid = _hash_window_shingles(windows, config)
    hashes, token_idx, benchmark_counts = np.unique(
        window_hashes[is_valid], return_inverse=True, return_counts=True
    )
    all_tokens = Tokens(
        windows.vocabulary, ragged.distinct(config.widths(windows.lengths)), hashes
    )
    frequency = np.full(window_hashes.shape, np.inf)
    frequency[is_valid] = (
        _count_corpus_tokens(docs, all_tokens) + 1 - 1 / benchmark_counts
    )[token_idx]

    prefix_lengths = (
        config.shingles(windows.lengths) - config.needed(windows.lengths) + 1
    )
    window_idx, ranks = np.nonzero(
        np.arange(config.window_words) < prefix_lengths[:, None]
    )
    offsets = np.argsort(frequency, axis=1, kind="stable")[window_idx, ranks]
    order = np.argsort(window_hashes[window_idx, offsets], kind="stable")
    hashes, sizes = np.unique(window_hashes[window_idx, offsets], return_counts=True)
    return all_tokens._replace(hashes=hashes), PrefixIndex(
        ragged.lengths_to_bounds(sizes), window_idx[order], offsets[order]
    )


def _meets_containment_threshold(
    passages: np.ndarray,
    window_words: np.ndarray,
    lengths: np.ndarray,
    config: MatchConfig,
) -> np.ndarray:
    """Check whether each passage contains enough of its window's shingles, comparing words rather than hashes."""
    cumulative_matches = np.pad(
        np.cumsum(passages == window_words, axis=1, dtype=np.int16), ((0, 0), (1, 0))
    )
    widths = config.widths(lengths)
    matched_shingles = np.zeros(len(lengths), np.int64)
    for width in ragged.distinct(widths):
        width_matches = cumulative_matches[widths == width]
        matched_shingles[widths == width] = (
            width_matches[:, width:] - width_matches[:, :-width] == width
        ).sum(axis=1)
    return matched_shingles >= config.needed(lengths)


def find_windows(
    texts: pa.Array,
    windows: BenchmarkWindows,
    tokens: Tokens,
    prefix_index: PrefixIndex,
    config: MatchConfig,
) -> pa.StructArray:
    """Return the word count, matched word positions and matching benchmark item ids for each text."""
    words, bounds = _encode_words(texts, windows.vocabulary)
    positions, token_idx = _find_tokens(words, bounds, tokens)
    candidate_counts = (
        prefix_index.bounds[token_idx + 1] - prefix_index.bounds[token_idx]
    )
    padded = np.append(words, np.full(config.window_words, UNKNOWN, words.dtype))
    passages = np.lib.stride_tricks.sliding_window_view(padded, config.window_words)
    is_hit = np.zeros(len(words), bool)
    match_keys = np.zeros(0, np.int64)
    window_count = max(len(windows.words), 1)
    for chunk in ragged.chunk_by_size(candidate_counts, CANDIDATES_AT_ONCE):
        entries = ragged.concat_ranges(
            prefix_index.bounds[token_idx[chunk]], candidate_counts[chunk]
        )
        token_positions = np.repeat(positions[chunk], candidate_counts[chunk])
        text_idx = np.searchsorted(bounds, token_positions, "right") - 1
        window_idx = prefix_index.windows[entries]
        starts = token_positions - prefix_index.offsets[entries]
        lengths = windows.lengths[window_idx]
        valid_idx = np.flatnonzero(
            (starts >= bounds[text_idx]) & (starts + lengths <= bounds[text_idx + 1])
        )
        valid_idx = valid_idx[
            _meets_containment_threshold(
                passages[starts[valid_idx]],
                windows.words[window_idx[valid_idx]],
                lengths[valid_idx],
                config,
            )
        ]
        is_hit[ragged.concat_ranges(starts[valid_idx], lengths[valid_idx])] = True
        match_keys = ragged.distinct(
            np.append(
                match_keys, text_idx[valid_idx] * window_count + window_idx[valid_idx]
            )
        )

    text_idx, window_idx = np.divmod(match_keys, window_count)
    item_counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
    id_count = max(len(windows.item_ids), 1)
    item_idx = windows.items[
        ragged.concat_ranges(windows.item_bounds[window_idx], item_counts)
    ]
    text_idx, item_idx = np.divmod(
        ragged.distinct(np.repeat(text_idx, item_counts) * id_count + item_idx),
        id_count,
    )
    hits = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hits, bounds)
    fields = {
        "n_words": np.diff(bounds),
        "hit_words": ragged.to_list_array(
            (hits - bounds[ragged.parent_indices(hit_bounds)]).astype(np.int32),
            hit_bounds,
        ),
        "item_ids": ragged.to_list_array(
            windows.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(bounds))),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_matches_column(
    docs: DataFrame, items: pa.Table, id_type: DataType, config: MatchConfig
) -> Column:
    """Index and broadcast the benchmark items, and return a column with each document's ``find_windows`` result."""
    windows = build_benchmark_windows(items, config)
    broadcast_getters = [
        broadcast_record(docs.sparkSession, record)
        for record in (windows, *build_prefix_index(docs, windows, config))
    ]
    return apply_text_udf(
        lambda texts: find_windows(
            texts, *(getter() for getter in broadcast_getters), config
        ),
        f"n_words long, hit_words array<int>, item_ids array<{id_type.simpleString()}>",
    )


def _mark_contamination_by_join(
    packed_df: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join matches back to documents. Only matched documents and a few Bloom filter false positives are shuffled."""
    matches_df = find_matches_by_join(packed_df, benchmark, *config)
    text = col("text")
    keyed_df = packed_df.select(
        "row",
        *alias_columns(
            text_key=text_key(text), n_words=size(extract_words(text)).cast("long")
        ),
    )
    bloom_filter = KeyBloomFilter(matches_df.select("text_key"))
    candidates_df = bloom_filter(keyed_df).join(
        matches_df.hint("merge"), "text_key", "left"
    )
    annotated_df = candidates_df.unionByName(
        bloom_filter.others(keyed_df), allowMissingColumns=True
    )
    return annotated_df.withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    min_hit_percent: int = 5,
    broadcast_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Flag the words of each ``text`` that fall within a matching window of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    a window yields one window; an item with no words yields none. Adds ``n_words``, ``hit_words`` (0-based
    positions, ascending), ``n_hit``, ``item_ids`` (ascending) and ``contaminated``, which is true when there is at
    least one hit and hits make up at least ``min_hit_percent`` of the words. Existing columns with these names are
    replaced.

    Each row is evaluated independently on its full text, regardless of length. Null text has no words, and empty input
    gives empty output. Duplicate items count once, and items that share an id are listed once. Items with a null id
    produce hits but are not listed. If the benchmark text is at most ``broadcast_bytes``, its index (about twenty
    times that size) is broadcast. Larger benchmarks fall back to a join on the windows, with the same result.
    """
    items = benchmark.select("item_id", col("text").cast("string"))
    packed_df = docs.select(pack_row(), col("text").cast("string"))
    if (
        items.agg(F.sum(coalesce_zero(octet_length("text")) + 1)).first()[0] or 0
    ) <= broadcast_bytes:
        matches_col = _build_matches_column(
            packed_df, items.toArrow(), items.schema["item_id"].dataType, config
        )
        annotated_df = packed_df.withColumn("found", matches_col).select(
            "row", "found.*"
        )
    else:
        annotated_df = _mark_contamination_by_join(packed_df, items, config)
    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    result_cols = alias_columns(
        n_hit=n_hit, item_ids=sort_array("item_ids"), contaminated=contaminated
    )
    return unpack_row(annotated_df, "n_words", "hit_words", *result_cols)
