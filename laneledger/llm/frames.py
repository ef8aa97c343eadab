"""DataFrame helpers for adding columns and running Arrow UDFs on text with bounded memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.types import DataType

from laneledger.llm.ragged import chunk_by_size

Record = TypeVar("Record", bound=tuple)

# Processing a slice of texts takes about twenty times its size in memory.
SLICE_BYTES = 2 * 1024 * 1024


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` each, without splitting any individual text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to slices of a text column; it must return one value per text. Only the texts leave the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        col(column).cast("string")
    )


def broadcast_record(spark: SparkSession, record: Record) -> Callable[[], Record]:
    """Broadcast a named tuple and return a getter that tasks call to read it."""
    record_type = type(record)
    broadcast_fields = spark.sparkContext.broadcast(tuple(record))
    return lambda: record_type(*broadcast_fields.value)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_cols``, which replace any input columns of the same name."""
    # Select the added columns first so their references to intermediate columns cannot resolve to input columns.
    df = df.select("row", *added_cols)
    added_names = df.columns[1:]
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, added_names)
    ]
    return df.select(
        *(df["row"][name].alias(name) for name in passthrough_names), *added_names
    )


def document_key() -> Column:
    """Build a key for joining results back to a document, even if its id is null or duplicated.

    Keys sort by id, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("key")
