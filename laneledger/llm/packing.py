"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes the documents and counts tokens within each partition. Prefix sums of the partition totals
give each document its offset in a global token stream, and the second pass splits that stream into sequences
within each partition. Only the few sequences that span a slice boundary are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from laneledger.llm import ragged
from laneledger.llm.frames import iter_text_slices
from laneledger.llm.tokens import get_doc_id_type, compute_partition_offsets, tokenize

ID_BYTES = 4
SLICE_BYTES = 8 * 1024 * 1024


def _split_into_segments(
    docs: pa.RecordBatch, partition_offsets: np.ndarray, id_type: str, length: int
) -> pa.RecordBatch:
    """Split a batch of documents into contiguous sequence segments, with a boundary record per document piece."""
    token_ids, bounds = ragged.from_binary(docs["ids"], id_type)
    doc_lengths = np.diff(bounds)
    doc_starts = partition_offsets[docs["part"].to_numpy()] + docs["before"].to_numpy()
    sequence_counts = (
        (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
    )
    doc_indices = np.repeat(np.arange(len(docs)), sequence_counts)
    sequence_ids = ragged.concat_ranges(doc_starts // length, sequence_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_ends = np.minimum(
        (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length
    )
    pieces = pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": doc_lengths[doc_indices],
            "offset": piece_starts % length,
        }
    )
    segment_starts = np.flatnonzero(
        (piece_starts % length == 0)
        | np.append(True, piece_starts[1:] != piece_ends[:-1])
    )
    piece_bounds = np.append(segment_starts, len(doc_indices))
    token_bounds = ragged.lengths_to_bounds(piece_ends - piece_starts)[piece_bounds]
    return pa.record_batch(
        {
            "sequence_id": sequence_ids[segment_starts],
            "n_tokens": np.diff(token_bounds),
            "ids": ragged.to_binary(token_ids.astype("<u4"), token_bounds),
            "pieces": ragged.to_list_array(pieces.to_struct_array(), piece_bounds),
        }
    )


def _assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate each sequence's segments in offset order. A sequence has at most one segment per token."""
    sorted_segments = sort_array(
        collect_list(struct(col("pieces")[0]["offset"], "ids", "pieces"))
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    token_ids = aggregate("stretches.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_segments.alias("stretches"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(
                token_ids,
                padded_length * ID_BYTES,
                lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            flatten("stretches.pieces").alias("pieces"),
        )
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the last sequence can be short; it is padded
    with ``pad_id`` unless its length is a power of two. Each piece maps ``length`` tokens at ``offset`` in the
    sequence to position ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens in total.

    Documents are concatenated in input partition order, each terminated by ``end_id``. Every row is packed,
    including those with null or duplicate ids. A null or empty text produces only ``end_id``, a long text spans
    as many sequences as needed, and empty input gives empty output.
    """
    tokenized = tokenize(docs, tokenizer_file, end_id)
    broadcast_offsets = docs.sparkSession.sparkContext.broadcast(
        compute_partition_offsets(tokenized.rows)
    )
    id_type = tokenized.id_type
    piece_schema = f"struct<doc_id: {get_doc_id_type(docs)}, start: long, length: long, doc_tokens: long, offset: long>"

    def build_segments(complete: bool) -> DataFrame:
        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_text_slices(batch["ids"], SLICE_BYTES):
                    segments = _split_into_segments(
                        batch[row_slice], broadcast_offsets.value, id_type, length
                    )
                    yield segments.filter(
                        (segments["n_tokens"].to_numpy() == length) == complete
                    )

        return tokenized.rows.mapInArrow(
            split_partition,
            f"sequence_id long, n_tokens long, ids binary, pieces array<{piece_schema}>",
        )

    return build_segments(complete=True).unionByName(
        _assemble_sequences(build_segments(complete=False), length, pad_id)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``sequence_id``, boundary record and slice of ``ids``."""
    byte_offset, byte_length = (
        (col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, byte_length))
