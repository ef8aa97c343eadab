"""Parse CSV files of any size into records in parallel, with support for multiline quoted fields.

Files are read as lines, so Spark can split them freely. In most files every line is a complete record, even if padded,
short or quoted. One scan identifies these *plain* files, which are then read with built-in functions and no shuffle.

In the other files, a split may start inside a quoted field, which cannot be determined from that split alone.

1. Each split is summarized as four numbers that give its effect on the quote state for either starting state. If its
   leading lines would close an open record, they are stored as its *head*.
2. A per-file prefix scan over the summaries finds the records that cross split boundaries.
3. Each split's lines are assembled into records. A record that crosses a boundary is completed from the next head.

These steps read the files twice and shuffle only the heads. An extra pass is needed only to fetch the middle of a
record that spans an entire split, or tens of thousands of its lines.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat_ws,
    contains,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.text import regex_full_match, strip_trailing_cr
from laneledger.session import materialize
from laneledger.sources.csv_splits import (
    EARLIER,
    NO_LINE,
    group_by_split,
    take_first_lines,
    assemble_records,
    summarize_split,
)

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# Possessive quantifiers prevent a stack overflow in Java's regex engine on long fields.
QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f'(?:{QUOTED_FIELD_PATTERN}|[^",][^,]*+|)'
COMPLETE_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?"

# Number of leading lines to sample. A partial record among them suggests that scanning for plain files won't pay off.
HEAD_LINE_COUNT = 1000

# Continuations of cross-split records are broadcast up to this total size. Above it, all records use a regular join.
BROADCAST_BYTES = 64 * 1024 * 1024

# A split's first ``skipped`` lines belong to the record that begins at line ``from_line`` of ``from_split``.
SPLIT_BOUNDARY_DTYPE = np.dtype(
    [(name, np.int64) for name in ("split", "skipped", "from_split", "from_line")]
    + [("ends_open", bool)]
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` as bytes, along with its ``file``, its ``split`` key and that split's ``offset``."""
    file, offset, length = (
        f"_metadata.file_{name}" for name in ("path", "block_start", "block_length")
    )
    split_columns = alias_columns(
        file=file, offset=offset, split=xxhash64(file, offset, length)
    )
    return spark.read.text(str(path), lineSep="\n").select(
        *split_columns, col("value").cast("binary").alias("line")
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Apply ``summarize_split`` to each split, and include its ``head`` if that fits in the first two batches."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks in group_by_split(batches):
            first_chunks = list(itertools.islice(chunks, 2))
            summary = summarize_split(itertools.chain(first_chunks, chunks))
            has_head = split["offset"] > 0 and 0 <= summary["closed_at"] < sum(
                map(len, first_chunks)
            )
            head = pa.array(
                [
                    (
                        take_first_lines(first_chunks, summary["closed_at"] + 1)
                        if has_head
                        else None
                    )
                ],
                pa.binary(),
            )
            yield pa.RecordBatch.from_pylist([split | summary]).append_column(
                "head", head
            )

    line_if_needed = when(
        (col("offset") > 0) | contains("line", lit(b'"')), col("line")
    )
    pruned_df = lines.select(
        xxhash64("file").alias("file"), "offset", "split", line_if_needed.alias("line")
    )
    numeric_fields = ", ".join(
        f"{name} long" for name in ("file", "offset", "split", *summarize_split([]))
    )
    return materialize(
        pruned_df.mapInArrow(summarize_partition, f"{numeric_fields}, head binary")
    )


def resolve_split_boundaries(summaries: pa.Table) -> np.ndarray:
    """Propagate the quote state through the splits in order, and return a ``SPLIT_BOUNDARY_DTYPE`` entry for each."""
    boundaries = np.zeros(len(summaries), SPLIT_BOUNDARY_DTYPE)
    boundaries["split"], line_counts = (
        summaries["split"].to_numpy(),
        summaries["lines"].to_numpy(),
    )
    summary_columns = (
        summaries[name].to_pylist()
        for name in ("file", "opened_afresh", "closed_at", "opened_after")
    )
    previous_file = None
    origin_index = 0
    open_line = NO_LINE
    for index, (file, opened_afresh, closed_at, opened_after) in enumerate(
        zip(*summary_columns)
    ):
        if file != previous_file or open_line == NO_LINE:
            previous_file = file
            origin_index = index
            open_line = opened_afresh
            continue
        if closed_at != NO_LINE:
            boundaries["ends_open"][origin_index] = True
            crossed_boundaries = boundaries[origin_index + 1 : index + 1]
            crossed_boundaries["skipped"] = [
                *line_counts[origin_index + 1 : index],
                closed_at + 1,
            ]
            crossed_boundaries["from_split"], crossed_boundaries["from_line"] = (
                boundaries["split"][origin_index],
                open_line,
            )
        if opened_after != EARLIER:
            origin_index, open_line = index, opened_after
    return boundaries


def _assemble_split_records(lines: DataFrame, boundaries: np.ndarray) -> DataFrame:
    sorted_boundaries = np.sort(boundaries, order="split")
    boundaries_broadcast = lines.sparkSession.sparkContext.broadcast(
        (sorted_boundaries["split"].copy(), sorted_boundaries)
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_keys, split_boundaries = boundaries_broadcast.value
        for split, chunks in group_by_split(batches):
            boundary = split_boundaries.take(
                np.searchsorted(split_keys, split["split"]), mode="clip"
            )
            if boundary["split"] != split["split"]:
                raise RuntimeError(
                    f"{split['file']} is no longer split as it was when its quotes were scanned"
                )
            for records in assemble_records(
                chunks, int(boundary["skipped"]), boundary["ends_open"]
            ):
                split_columns = {
                    name: pa.repeat(value, len(records["record"]))
                    for name, value in split.items()
                }
                yield pa.record_batch(split_columns | records)

    schema = "file string, offset long, split long, line_no long, record binary, broken boolean"
    return lines.mapInArrow(assemble_partition, schema)


def _long_heads(lines: DataFrame, line_counts: dict[int, int]) -> DataFrame:
    """Read the given number of leading lines from each ``split`` in ``line_counts`` as its ``head``."""

    def read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in group_by_split(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    split
                    | {"head": take_first_lines(chunks, line_counts[split["split"]])}
                ]
            )

    filtered_df = lines.where(col("split").isin(list(line_counts))).select(
        "split", "offset", "line"
    )
    return filtered_df.mapInArrow(read_heads, "split long, offset long, head binary")


def _get_record_continuations(
    lines: DataFrame, summaries: DataFrame, crossed_boundaries: np.ndarray
) -> DataFrame:
    """Return the ``rest`` of each cross-split record, keyed by the ``split`` and ``line_no`` where it starts."""
    boundaries_df = lines.sparkSession.createDataFrame(
        pa.table(
            {
                name: crossed_boundaries[name].copy()
                for name in SPLIT_BOUNDARY_DTYPE.names
            }
        )
    )
    heads = summaries.where(isnotnull("head")).select("split", "offset", "head")
    if missing_head_line_counts := dict(
        boundaries_df.join(heads, "split", "left_anti")
        .select("split", "skipped")
        .collect()
    ):
        heads = heads.union(_long_heads(lines, missing_head_line_counts))
    sorted_heads = sort_array(
        collect_list(struct("offset", col("head").cast("string").alias("text")))
    )
    heads_by_record = heads.join(boundaries_df, "split").groupBy(
        *alias_columns(split="from_split", line_no="from_line")
    )
    continuations = materialize(
        heads_by_record.agg(array_join(sorted_heads["text"], "").alias("rest"))
    )
    return (
        broadcast(continuations)
        if continuations.agg(F.sum(octet_length("rest"))).first()[0] <= BROADCAST_BYTES
        else continuations
    )


def _joined_records(lines: DataFrame) -> DataFrame:
    summaries = _summarize_splits(lines)
    # Collecting is safe because the driver already holds an entry for each split.
    boundaries = resolve_split_boundaries(
        summaries.drop("head")
        .toArrow()
        .sort_by([("file", "ascending"), ("offset", "ascending")])
    )
    records = _assemble_split_records(lines, boundaries)
    record = col("record").cast("string")
    broken = col("broken")
    if boundaries["skipped"].any():
        records = records.join(
            _get_record_continuations(
                lines, summaries, boundaries[boundaries["skipped"] > 0]
            ),
            ["split", "line_no"],
            "left",
        )
        record = concat_ws("", record, "rest")
        broken = broken & isnull("rest")
    return _select_record_columns(
        records, record, broken, is_header=(col("offset") == 0) & (col("line_no") == 0)
    )


def _select_record_columns(
    df: DataFrame, record: Column, broken: Column, is_header: Column
) -> DataFrame:
    return df.select(
        "file",
        *alias_columns(
            record=strip_trailing_cr(record), broken=broken, is_header=is_header
        ),
    )


def _is_partial_record() -> Column:
    text = col("line").cast("string")
    return text.contains('"') & ~regex_full_match(text, COMPLETE_RECORD_PATTERN)


def _find_irregular_files(lines: DataFrame, is_header: Column) -> list[str]:
    """Return the non-plain files. A plain file has no partial records and matches ``is_header`` on line one only."""
    row_id = when(col("offset") == 0, monotonically_increasing_id())
    flagged_df = lines.select(
        "file",
        *alias_columns(
            place=row_id, is_header=is_header, is_fragment=_is_partial_record()
        ),
    )
    has_one_header = (count_if("is_header") == 1) & min_by(
        "is_header", "place"
    ).eqNullSafe(True)
    files = (
        flagged_df.where(isnotnull("place") | col("is_header") | col("is_fragment"))
        .groupBy("file")
        .agg((has_one_header & ~bool_or("is_fragment")).alias("is_plain"))
    )
    return [row.file for row in files.where(~col("is_plain")).collect()]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw CSV ``record`` without its line terminator, along with its ``file`` and an ``is_header`` flag.

    A record may span any number of lines and splits. A line whose quote is never properly closed becomes its own
    ``broken`` record and does not affect other records.

    All passes must see the same splits, but Spark sizes them based on the cores currently available. This function
    therefore pins ``spark.sql.files.minPartitionNum`` to the current default, unless the session already sets it.
    """
    if spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    lines = _read_lines(spark, path)
    line = col("line")
    line_if_first = when(monotonically_increasing_id() == 0, line)
    sample_rows = lines.select(
        *alias_columns(line=line_if_first, is_fragment=_is_partial_record())
    ).take(HEAD_LINE_COUNT)
    if not sample_rows or any(row.is_fragment for row in sample_rows):
        return _joined_records(lines)
    is_header = line.eqNullSafe(lit(sample_rows[0].line))
    irregular_files = _find_irregular_files(lines, is_header)
    # Spark applies file path filters before opening files, so each branch scans only its own files.
    is_irregular = col("file").isin(irregular_files)
    plain_records = _select_record_columns(
        lines.where(~is_irregular), line.cast("string"), lit(False), is_header
    )
    return (
        plain_records.union(_joined_records(lines.where(is_irregular)))
        if irregular_files
        else plain_records
    )


def read_lines_without_header(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_text``, skipping each file's header (the first line of the split at offset 0)."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in group_by_split(batches):
            for index, chunk in enumerate(chunks):
                yield pa.record_batch(
                    {"line": chunk[1:] if split["offset"] == index == 0 else chunk}
                )

    lines = (
        _read_lines(spark, path).drop("file").mapInArrow(drop_headers, "line binary")
    )
    return lines.select(col("line").cast("string").alias("line_text"))
