"""Token files: a corpus's token ids in ``doc_id`` order, Huffman-coded in independently decodable blocks.

A token dataset is a directory with three tables. Parquet is used only as a container, which provides Spark's
atomic commits on any file system.

``code``
    Each token ``id`` and its code length in ``bits``, based on corpus-wide counts. See ``huffman.HuffmanCode``.
``blocks``
    One row per block of whole documents: ``part`` (partition id), ``before`` (token offset within the partition),
    ``n_tokens``, ``doc_ids``, ``doc_tokens``, the bit stream ``payload``, its ``crc32``, and ``checkpoints``,
    the bit offset of every 256th token.
``parts``
    Each ``part`` and ``first``, its global token offset. Written last, this table marks the dataset as complete.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, raise_error, when

from laneledger.llm import ragged
from laneledger.llm.frames import iter_text_slices
from laneledger.llm.huffman import HuffmanCode, compute_code_lengths
from laneledger.llm.tokens import (
    TokenTable,
    get_doc_id_type,
    compute_partition_offsets,
    tokenize,
)
from laneledger.operators.joins import look_up

CHECKPOINT_TOKENS = 256


def _count_token_ids(table: TokenTable) -> np.ndarray:
    id_type, id_limit = table.id_type, table.id_limit

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["ids"]):
                counts += np.bincount(
                    ragged.from_binary(batch["ids"][row_slice], id_type)[0],
                    minlength=id_limit,
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    totals = (
        table.rows.select("ids")
        .mapInArrow(count_partition, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(id_limit, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(
    table: TokenTable, code_lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    id_type = table.id_type

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(code_lengths)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            ids, bounds = ragged.from_binary(batch["ids"], id_type)
            doc_bounds = np.array(
                [
                    0,
                    *(
                        chunk.stop
                        for chunk in ragged.chunk_by_size(np.diff(bounds), block_tokens)
                    ),
                ]
            )
            block_bounds = bounds[doc_bounds]
            blocks = np.split(ids, block_bounds[1:-1])
            payloads, checkpoints = zip(
                *(code.encode(block, CHECKPOINT_TOKENS) for block in blocks)
            )
            yield pa.record_batch(
                {
                    "part": np.full(len(blocks), partition_id, np.int32),
                    "before": token_offset + block_bounds[:-1],
                    "n_tokens": np.diff(block_bounds),
                    "doc_ids": ragged.to_list_array(batch["doc_id"], doc_bounds),
                    "doc_tokens": ragged.to_list_array(np.diff(bounds), doc_bounds),
                    "checkpoints": pa.array(checkpoints),
                    "crc32": pa.array(map(zlib.crc32, payloads), pa.int64()),
                    "payload": pa.array(payloads, pa.binary()),
                }
            )
            token_offset += len(ids)

    # The secondary sort keys break ties between rows with the same doc_id and let them span multiple partitions.
    sort_keys = col("doc_id").asc_nulls_last(), "checksum", "part", "before"
    return (
        table.rows.withColumn("checksum", crc32("ids"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
        .mapInArrow(
            encode_partition,
            f"part int, before long, n_tokens long, doc_ids array<{get_doc_id_type(table.rows)}>, doc_tokens array<long>,"
            " checkpoints array<long>, crc32 long, payload binary",
        )
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    max_bits: int = 18,
    block_tokens: int = 32_768,
) -> None:
    """Tokenize each full ``text``, append ``eos_id`` and write to a new directory. Never overwrites token files.

    A null or empty text encodes to just ``eos_id``, and a text longer than ``block_tokens`` gets its own block.
    Null doc ids sort last; rows with duplicate ids are all written, ordered by token checksum. Empty input produces
    a dataset with no blocks. ``max_bits`` caps the code length, which bounds the size of the decoding table.
    """
    spark = docs.sparkSession
    table = tokenize(docs, tokenizer_file, eos_id)
    code_lengths = compute_code_lengths(_count_token_ids(table), max_bits)
    code_table = pa.table(
        {"id": np.arange(len(code_lengths)), "bits": code_lengths.astype(np.int8)}
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")
    _encode_blocks(table, code_lengths, block_tokens).write.parquet(
        f"{path}/blocks", compression="none"
    )
    partition_offsets = compute_partition_offsets(spark.read.parquet(f"{path}/blocks"))
    parts_table = pa.table(
        {
            "part": np.arange(len(partition_offsets), dtype=np.int32),
            "first": partition_offsets,
        }
    )
    spark.createDataFrame(parts_table).coalesce(1).write.parquet(f"{path}/parts")


def _decode_documents(blocks: pa.RecordBatch, code: HuffmanCode) -> pa.RecordBatch:
    data, byte_bounds = ragged.from_binary(blocks["payload"], np.uint8)
    n_tokens = blocks["n_tokens"].to_numpy()
    checkpoint_bounds = ragged.lengths_to_bounds(
        blocks["checkpoints"].value_lengths().to_numpy()
    )
    block_indices = ragged.parent_indices(checkpoint_bounds)
    token_offsets = (
        np.arange(len(block_indices)) - checkpoint_bounds[block_indices]
    ) * CHECKPOINT_TOKENS
    checkpoints = (
        blocks["checkpoints"].flatten().to_numpy() + 8 * byte_bounds[block_indices]
    )
    ids = code.decode(
        data,
        checkpoints,
        np.minimum(n_tokens[block_indices] - token_offsets, CHECKPOINT_TOKENS),
    )

    bounds = ragged.lengths_to_bounds(blocks["doc_tokens"].flatten().to_numpy())
    offset_deltas = blocks["start"].to_numpy() - ragged.lengths_to_bounds(n_tokens)[:-1]
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": bounds[:-1]
            + np.repeat(offset_deltas, blocks["doc_ids"].value_lengths()),
            "n_tokens": np.diff(bounds),
            "ids": ragged.to_binary(ids.astype("<u4", copy=False), bounds),
        }
    )


def read_token_files(
    spark: SparkSession, path: str, token_range: range | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``token_range`` is given, only documents that overlap
    it are returned, and only their blocks are decoded. A corrupt block fails the read.
    """
    bits = spark.read.parquet(f"{path}/code").toArrow().sort_by("id")["bits"]
    code_lengths = bits.to_numpy().astype(np.uint8)
    blocks = look_up(
        spark.read.parquet(f"{path}/blocks"),
        spark.read.parquet(f"{path}/parts"),
        "part",
    )
    start = col("start")
    overlaps_range = (
        lit(True)
        if token_range is None
        else (start < token_range.stop) & (start + col("n_tokens") > token_range.start)
    )
    checksum_error = raise_error(
        format_string("The token block at %d is damaged", start)
    )
    payload = when(crc32("payload") == col("crc32"), col("payload")).otherwise(
        checksum_error
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(code_lengths)
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"]):
                yield _decode_documents(batch[row_slice], code)

    doc_id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        blocks.withColumn("start", col("first") + col("before"))
        .where(overlaps_range)
        .withColumn("payload", payload)
        .mapInArrow(
            decode_partition,
            f"doc_id {doc_id_type}, start long, n_tokens long, ids binary",
        )
        .where(overlaps_range)
    )
