"""Removing runs of lines that the corpus has had before (after Raffel et al., 2020), in built-in functions alone.

Every three consecutive lines are hashed. The first place of each window is a plain minimum, so a window that
half the corpus shares is reduced inside the tasks that read it. Only hashes and line numbers are shuffled to
find the later places; the texts are shuffled once, to meet the lines that they lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from laneledger.functions.columns import expand_struct_once, alias_columns
from laneledger.llm.frames import document_key, unpack_row, pack_row
from laneledger.operators.joins import skew_join_aggregate
from laneledger.session import materialize

WHITE_SPACE = " \t\v\f\r"
WINDOW_HASH_COLUMNS = ["high_hash", "low_hash"]


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """A row per window: its 128-bit hash, its document's ``key``, and its ``first`` and ``last`` line number."""

    def numbered(line: Column, number: Column) -> Column:
        return struct(*alias_columns(line=btrim(line, lit(WHITE_SPACE)), number=number))

    filled = F.filter(
        transform(F.split("text", "\n"), numbered), lambda entry: entry["line"] != ""
    )
    lines = col("lines")

    def window(_: Column, start: Column) -> Column:
        own = [lines[start + offset] for offset in range(window_lines)]
        halves = {
            name: xxhash64(lit(name), *(entry["line"] for entry in own))
            for name in WINDOW_HASH_COLUMNS
        }
        return struct(
            *alias_columns(**halves, first=own[0]["number"], last=own[-1]["number"])
        )

    windows = transform(array_repeat(lit(0), size(lines) - window_lines + 1), window)
    return docs.select(
        document_key(), expand_struct_once(struct(filled.alias("lines")))
    ).select("key", inline(windows))


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """For each document that loses lines, their numbers in order: all that its later windows cover."""
    place = struct("key", "first")
    repeated = (
        windows.groupBy(*WINDOW_HASH_COLUMNS)
        .agg(*alias_columns(earliest=F.min(place), places=count("*")))
        .where(col("places") > 1)
    )
    covered = array_distinct(flatten(collect_set(sequence("first", "last"))))
    return (
        skew_join_aggregate(windows, repeated, WINDOW_HASH_COLUMNS)
        .where(place != col("earliest"))
        .groupBy("key")
        .agg(sort_array(covered).alias("removed_lines"))
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Cut from each ``text`` every window of lines that occurred earlier, by ``doc_id`` and then by line.

    Lines end at a line feed and are compared without the white space around them. Blank lines belong to no
    window, but go with one that they lie inside. Adds ``n_lines`` (before the cut) and ``removed_lines``
    (numbers from 0). What is left is unchanged; a text that loses all its lines is empty, and null stays null.

    Every row is returned. Null ids come last, and texts with one id are ordered by their hash. Rows that agree in
    id and text are one document and get the same result. Where a window overlaps its own repeat, as in five
    equal lines, all that the repeat covers goes. A text may be of any length, an empty table stays empty, and an added
    column replaces the caller's of its name.
    """
    removed = _find_duplicate_lines(materialize(_hash_line_windows(docs, window_lines)))
    joined = skew_join_aggregate(
        docs.select(pack_row(), document_key()), removed, ["key"], "left"
    )
    text, lines = col("row.text"), col("lines")
    split = joined.select(
        "row",
        "removed_lines",
        expand_struct_once(struct(F.split(text, "\n").alias("lines"))),
    )
    left = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    shortened = array_join(transform(left, lambda number: lines[number]), "\n")
    return unpack_row(
        split,
        *alias_columns(
            text=when(isnull("removed_lines"), text).otherwise(shortened),
            n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
            removed_lines=coalesce("removed_lines", array()),
        ),
    )
