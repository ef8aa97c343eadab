"""Tokenize each document once and materialize the token ids in shared storage for later passes."""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from laneledger.llm import ragged
from laneledger.llm.encoders import create_encoder
from laneledger.llm.frames import iter_text_slices
from laneledger.session import materialize

SLICE_BYTES = 1024 * 1024


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenTable(NamedTuple):
    """Tokenized documents. ``rows`` has ``doc_id``, ``n_tokens`` and ``ids``, an ``id_type`` array stored as bytes.

    ``part`` is the document's input partition, and ``before`` is its token offset within that partition.
    """

    rows: DataFrame
    id_type: str
    id_limit: int


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> TokenTable:
    """Encode each full ``text`` and append ``eos_id``, treating null as empty. Only the driver reads the file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    driver_encoder = create_encoder(tokenizer_json)
    encoder_class = type(driver_encoder)
    id_limit = max(*driver_encoder.tokenizer.get_vocab().values(), eos_id) + 1
    id_type = "<u2" if id_limit <= 2**16 else "<u4"
    # Workers reuse broadcast values across tasks, so an encoder stored there is reused too, along with its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_class(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids.astype(id_type), bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": np.full(len(bounds) - 1, partition_id, np.int32),
                        "before": token_offset + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ragged.to_binary(ids, bounds),
                    }
                )
                token_offset += len(ids)

    schema = f"doc_id {get_doc_id_type(docs)}, part int, before long, n_tokens long, ids binary"
    tokens_df = docs.select("doc_id", col("text").cast("string")).mapInArrow(
        encode_partition, schema
    )
    return TokenTable(materialize(tokens_df, compression="zstd"), id_type, id_limit)


def get_doc_id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def compute_partition_offsets(df: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, indexed by ``part``. Collects only one total per partition."""
    partition_ids, totals = (
        column.to_numpy()
        for column in df.groupBy("part").sum("n_tokens").toArrow().columns
    )
    tokens_per_partition = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    tokens_per_partition[partition_ids] = totals
    return ragged.lengths_to_bounds(tokens_per_partition)[:-1]
