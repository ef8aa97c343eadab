"""Align the output of two tokenizers on the same text, as needed for cross-tokenizer distillation.

Each side's tokens end at cumulative byte offsets. The two sets of end offsets are intersected with a hash lookup
from offset to token index. In order, the shared offsets split the two id lists into *groups* that cover the same
bytes. Each group is then expanded into *links*, the pairs of its tokens that overlap.

``align_tokens`` encodes the corpus once and materializes the result. ``count_token_pairs`` counts the linked id pairs
in it, and ``score_links`` scores each document by how frequent its links are. No text or token list is shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    inline,
    monotonically_increasing_id,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.llm import ragged
from laneledger.llm.frames import iter_text_slices
from laneledger.llm.token_pairs import PairEncoder, Tokens
from laneledger.llm.tokens import get_doc_id_type
from laneledger.session import materialize

SLICE_BYTES = 512 * 1024
MAX_COMMON_PAIRS = 1_000_000

# A link's step encodes which sides advanced to their next token. Both advance at the start of a group.
NEXT_A, NEXT_B, NEXT_GROUP = 1, 2, 3

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
LIST_COLUMNS = ("ids_a", "ids_b", "steps")


class Alignments(NamedTuple):
    """``rows`` has ``doc_id``, ``COUNT_COLUMNS`` and binary ``LIST_COLUMNS`` (``id_type`` ids, one step per link)."""

    rows: DataFrame
    id_type: str
    id_limit: int


class LinkBatch(NamedTuple):
    """Concatenated token ids and steps of several documents, with the document boundaries in ``steps``."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's token indices into ``ids_a`` and ``ids_b``."""
        return np.cumsum(self.steps != NEXT_B) - 1, np.cumsum(self.steps != NEXT_A) - 1

    def group_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group boundaries in each id list, and the document boundaries as group indices."""
        group_starts, (idx_a, idx_b) = (
            np.flatnonzero(self.steps == NEXT_GROUP),
            self.places(),
        )
        bounds_a = np.append(idx_a[group_starts], len(self.ids_a))
        bounds_b = np.append(idx_b[group_starts], len(self.ids_b))
        return bounds_a, bounds_b, np.searchsorted(group_starts, self.bounds)

    def pairs(self, id_limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct id pairs per document as ``a * id_limit + b``, their link counts, and document boundaries."""
        idx_a, idx_b = self.places()
        keys = np.sort(
            (ragged.parent_indices(self.bounds) * id_limit + self.ids_a[idx_a])
            * id_limit
            + self.ids_b[idx_b]
        )
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return (
            keys[run_starts] % id_limit**2,
            np.diff(run_starts, append=len(keys)),
            np.searchsorted(run_starts, self.bounds),
        )


def _find_group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's last token index on both sides. ``ends_a`` is sorted, so its matches in B are too."""
    index_in_b = (
        pc.index_in(pa.array(ends_a), value_set=pa.array(ends_b))
        .fill_null(-1)
        .to_numpy()
    )
    index_in_a = np.flatnonzero(index_in_b >= 0)
    return index_in_a, index_in_b[index_in_a]


def _compute_link_steps(
    a: Tokens, b: Tokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each link's step, and the document boundaries as group indices and as link indices.

    No two tokens share an end offset in the interior of a group, so a group of m and n tokens has m + n - 1
    links: one for its first tokens, plus one per interior token boundary.
    """
    ends_a = np.cumsum(a.widths)
    ends_b = np.cumsum(b.widths)
    last_a, last_b = _find_group_ends(ends_a, ends_b)
    link_bounds = ragged.lengths_to_bounds(
        np.diff(last_a, prepend=-1) + np.diff(last_b, prepend=-1) - 1
    )
    inner_ends_a = np.delete(ends_a, last_a)
    inner_ends_b = np.delete(ends_b, last_b)
    advances_a = np.argsort(
        np.concatenate([inner_ends_a, inner_ends_b]), kind="stable"
    ) < len(inner_ends_a)
    steps = np.zeros(link_bounds[-1], np.uint8)
    steps[link_bounds[:-1]] = NEXT_GROUP
    steps[steps == 0] = np.where(advances_a, NEXT_A, NEXT_B)
    doc_bounds = np.searchsorted(last_a, a.bounds)
    return steps, doc_bounds, link_bounds[doc_bounds]


def align_tokens(
    docs: DataFrame, byte_bpe_file: str, sentencepiece_file: str
) -> Alignments:
    """Align each row's full ``text`` between a byte-level BPE (A) and a SentencePiece model (B).

    Both encode the text with one leading space and no special tokens. A text has no tokens, groups or links if it is
    null or empty, or if either side's tokens do not round-trip byte for byte. Every row is aligned, even with a null
    or duplicate ``doc_id``, and long texts are not split. Empty input yields no rows. No other column is read or
    passed through, so names cannot collide. The two tokenizer files are only needed on the driver.
    """
    tokenizer_data = (
        Path(byte_bpe_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    id_limit = max(map(len, PairEncoder(*tokenizer_data).spellings))
    id_type = "<u2" if id_limit <= 2**16 else "<u4"
    # Workers reuse a broadcast value across tasks, so the encoder stored in it and its word cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"files": tokenizer_data}
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = PairEncoder(
                *tokenizer_broadcast.value["files"]
            )
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                a, b = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                steps, group_bounds, link_bounds = _compute_link_steps(a, b)
                counts = map(np.diff, (a.bounds, b.bounds, group_bounds, link_bounds))
                ids = (
                    ragged.to_binary(side.ids.astype(id_type), side.bounds)
                    for side in (a, b)
                )
                columns = [
                    batch["doc_id"][row_slice],
                    *counts,
                    *ids,
                    ragged.to_binary(steps, link_bounds),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", *COUNT_COLUMNS, *LIST_COLUMNS]
                )

    fields = [
        f"doc_id {get_doc_id_type(docs)}",
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} binary" for name in LIST_COLUMNS),
    ]
    aligned_df = docs.select("doc_id", col("text").cast("string")).mapInArrow(
        align_batches, ", ".join(fields)
    )
    return Alignments(materialize(aligned_df, compression="zstd"), id_type, id_limit)


def _iter_link_batches(
    ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array, id_type: str
) -> Iterator[LinkBatch]:
    for row_slice in iter_text_slices(ids_a, SLICE_BYTES):
        ids = (
            ragged.from_binary(side[row_slice], id_type)[0] for side in (ids_a, ids_b)
        )
        yield LinkBatch(*ids, *ragged.from_binary(steps[row_slice], np.uint8))


def _apply_alignment_udf(
    batch_fn: Callable[[LinkBatch], pa.Array], result_type: str, id_type: str
) -> Column:
    def apply_in_slices(ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(batch_fn, _iter_link_batches(ids_a, ids_b, steps, id_type)))
        )

    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(*LIST_COLUMNS)


def token_groups(aligned: Alignments) -> Column:
    """Return a column for ``aligned.rows`` listing the document's groups in order, with token ids ``a`` and ``b``."""

    def build_groups(links: LinkBatch) -> pa.Array:
        bounds_a, bounds_b, doc_bounds = links.group_bounds()
        sides = ragged.to_list_array(
            links.ids_a.astype(np.int32), bounds_a
        ), ragged.to_list_array(links.ids_b.astype(np.int32), bounds_b)
        return ragged.to_list_array(
            pa.StructArray.from_arrays(sides, ["a", "b"]), doc_bounds
        )

    return _apply_alignment_udf(
        build_groups, "array<struct<a: array<int>, b: array<int>>>", aligned.id_type
    )


def token_links(aligned: Alignments) -> Column:
    """Return a column for ``aligned.rows`` listing the document's links in order, as token positions ``a`` and ``b``."""

    def compute_positions(links: LinkBatch) -> pa.Array:
        first_link = links.bounds[ragged.parent_indices(links.bounds)]
        sides = [
            (indices - indices[first_link]).astype(np.int32)
            for indices in links.places()
        ]
        return ragged.to_list_array(
            pa.StructArray.from_arrays(sides, ["a", "b"]), links.bounds
        )

    return _apply_alignment_udf(
        compute_positions, "array<struct<a: int, b: int>>", aligned.id_type
    )


def groups_digest(aligned: Alignments) -> Column:
    """Return a column for ``aligned.rows``: the SHA-256 of the groups serialized like ``7,8|9;5|3,4``; empty if none."""
    id_limit = aligned.id_limit

    def compute_digests(links: LinkBatch) -> pa.Array:
        bounds_a, bounds_b, doc_bounds = links.group_bounds()
        ids = np.empty(len(links.ids_a) + len(links.ids_b), np.int64)
        ids[ragged.concat_ranges(bounds_a[:-1] + bounds_b[:-1], np.diff(bounds_a))] = (
            links.ids_a
        )
        ids[ragged.concat_ranges(bounds_a[1:] + bounds_b[:-1], np.diff(bounds_b))] = (
            links.ids_b
        )
        id_strings = pc.binary_join_element_wise(
            pa.array(np.arange(id_limit)).cast(pa.string()), "", ","
        )
        buffer, offsets = ragged.from_binary(id_strings.take(ids), np.uint8)
        buffer = buffer.copy()
        buffer[offsets[bounds_a[1:] + bounds_b[:-1]] - 1] = ord("|")
        buffer[offsets[bounds_a[1:] + bounds_b[1:]] - 1] = ord(";")
        serialized_docs = np.split(
            buffer, offsets[(bounds_a + bounds_b)[doc_bounds[1:-1]]]
        )
        return pa.array(
            [
                hashlib.sha256(doc[:-1]).hexdigest() if len(doc) else ""
                for doc in serialized_docs
            ]
        )

    return _apply_alignment_udf(compute_digests, "string", aligned.id_type)


def count_token_pairs(aligned: Alignments) -> DataFrame:
    """Return each linked (``id_a``, ``id_b``) pair with its document frequency ``n_documents``; duplicate rows count.

    ``is_best`` flags the pairs with the highest count for their ``id_a``, including ties.
    """
    id_type = aligned.id_type
    id_limit = aligned.id_limit

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_pairs = np.concatenate(
                [
                    links.pairs(id_limit)[0]
                    for links in _iter_link_batches(*batch.columns, id_type)
                ]
            )
            pairs, doc_counts = np.unique(doc_pairs, return_counts=True)
            yield pa.record_batch(
                [*np.divmod(pairs, id_limit), doc_counts],
                ["id_a", "id_b", "n_documents"],
            )

    # Window partitions are bounded: however frequent an id is, it has at most one row per id of the other vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("id_a"))
    return materialize(
        aligned.rows.select(*LIST_COLUMNS)
        .mapInArrow(count_batch_pairs, "id_a long, id_b long, n_documents long")
        .groupBy("id_a", "id_b")
        .agg(F.sum("n_documents").alias("n_documents"))
        .withColumn("is_best", col("n_documents") == max_count)
    )


def score_links(
    aligned: Alignments,
    counts_df: DataFrame,
    *extra_cols: Column,
    common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``n_best``, ``count_sum`` and ``extra_cols`` per row of ``aligned.rows``.

    ``n_best`` counts the links whose pair is flagged ``is_best`` in ``counts_df``, and ``count_sum`` sums
    ``n_documents`` over all links; pairs missing from ``counts_df`` contribute 0. The ``common_pairs`` most frequent
    pairs are broadcast, at 17 bytes each. The rest, none of which can be a hot key, are looked up with a join.
    """
    id_limit = aligned.id_limit
    counts_df = counts_df.select(
        (col("id_a") * id_limit + col("id_b")).alias("pair"), "is_best", "n_documents"
    )
    top_pairs = (
        counts_df.orderBy(desc("n_documents"), "pair")
        .limit(common_pairs)
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel greater than every pair so that searchsorted always returns a valid index.
    columns = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(top_pairs.columns, (id_limit**2, False, 0))
    ]
    lookup_broadcast = counts_df.sparkSession.sparkContext.broadcast(columns)

    def score_batch(links: LinkBatch) -> pa.Array:
        lookup_keys, is_best, n_documents = lookup_broadcast.value
        pairs, link_counts, doc_bounds = links.pairs(id_limit)
        lookup_idx = np.searchsorted(lookup_keys, pairs)
        is_rare = lookup_keys[lookup_idx] != pairs
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[is_rare], link_counts[is_rare]], ["pair", "uses"]
        )
        return pa.record_batch(
            {
                "n_best": ragged.segment_sums(
                    link_counts * ~is_rare * is_best[lookup_idx], doc_bounds
                ),
                "count_sum": ragged.segment_sums(
                    link_counts * ~is_rare * n_documents[lookup_idx], doc_bounds
                ),
                "rare": ragged.to_list_array(
                    rare_pairs, ragged.lengths_to_bounds(is_rare)[doc_bounds]
                ),
            }
        ).to_struct_array()

    score_schema = (
        "n_best long, count_sum long, rare array<struct<pair: long, uses: long>>"
    )
    temp_cols = alias_columns(
        so_far=_apply_alignment_udf(score_batch, score_schema, aligned.id_type),
        row=monotonically_increasing_id(),
    )
    scored_df = materialize(
        aligned.rows.select("doc_id", *COUNT_COLUMNS, *temp_cols, *extra_cols)
    )
    weights = {"n_best": col("is_best").cast("long"), "count_sum": col("n_documents")}
    rare_scores_df = (
        scored_df.select("row", inline("so_far.rare"))
        .join(counts_df.hint("merge"), "pair")
        .groupBy("row")
        .agg(
            *(
                F.sum(col("uses") * weight).alias(name)
                for name, weight in weights.items()
            )
        )
    )
    totals = (
        (col(f"so_far.{name}") + coalesce_zero(name)).alias(name) for name in weights
    )
    extra_col_names = aligned.rows.select(*extra_cols).columns
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id", *COUNT_COLUMNS, *totals, *extra_col_names
    )
