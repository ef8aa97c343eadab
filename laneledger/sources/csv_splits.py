"""Executor-side helpers that track quote state within file splits and assemble lines into CSV records.

An opening quote is recognized only at the start of a field, and the closing quote must end the field. A line that ends
inside quotes starts a multiline record, which later lines either close or invalidate with a misplaced quote. If the
record is invalid or never closed, its first line alone is marked as broken and parsing resumes at the next line.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*|)'
_ENDS_CLOSED = rf"(?:{_FIELD_PATTERN},)*{_FIELD_PATTERN}\r?"
_ENDS_OPEN = f'(?:{_FIELD_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'

# The first pair classifies lines that start a record; the second, lines that start inside a quoted field.
IS_RECORD = f"^{_ENDS_CLOSED}$"
OPENS = f"^{_ENDS_OPEN}$"
CLOSES = rf'^{_QUOTED_CONTENT_PATTERN}"(?:\r?|,{_ENDS_CLOSED})$'
STAYS_OPEN = f'^{_QUOTED_CONTENT_PATTERN}(?:",{_ENDS_OPEN})?$'

# Sentinel line numbers for "no line" and "a line in an earlier split".
NO_LINE, EARLIER = -2, -1


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group consecutive rows by ``split``, yielding each split's metadata and its ``line`` column in chunks."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            for start, end in itertools.pairwise(
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
            ):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in itertools.groupby(iter_chunks(), itemgetter(0))
    )


def _find_lines_with_quotes(lines: pa.Array) -> tuple[np.ndarray, pa.Array]:
    indices = (
        pc.indices_nonzero(pc.match_substring_regex(lines, '"'))
        .to_numpy()
        .astype(np.int64)
    )
    return indices, lines.take(indices)


def _regex_match_mask(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


class QuoteScanner:
    """Tracks quote state within a split. ``opened`` is the start line of the currently open record, if any."""

    def __init__(self, opened: int = NO_LINE, seen: int = 0):
        self.opened, self.seen = opened, seen

    def read(self, lines: pa.Array) -> list[tuple[int, int]]:
        """Scan ``lines`` and return the first and last line number of each multiline record that ends in them."""
        indices, quoted_lines = _find_lines_with_quotes(lines)
        line_numbers = (self.seen + indices).tolist()
        spans = []
        self.seen += len(lines)
        opens_mask = _regex_match_mask(quoted_lines, OPENS)
        if self.opened == NO_LINE and not opens_mask.any():
            return spans
        masks = (
            mask.tolist()
            for mask in (
                opens_mask,
                _regex_match_mask(quoted_lines, CLOSES),
                _regex_match_mask(quoted_lines, STAYS_OPEN),
            )
        )
        for line_no, opens_record, closes_record, stays_open in zip(
            line_numbers, *masks
        ):
            if self.opened != NO_LINE and closes_record:
                spans.append((self.opened, line_no))
                self.opened = NO_LINE
            elif self.opened == NO_LINE or not stays_open:
                self.opened = line_no if opens_record else NO_LINE
        return spans


def summarize_split(chunks: Iterable[pa.Array]) -> dict[str, int]:
    """Summarize a split's quote state transitions for both possible start states.

    If the split starts outside quotes, ``opened_afresh`` is the start line of any record left open. If it starts inside
    quotes, ``opened_after`` is that line instead, and ``closed_at`` is the line that closes the incoming record, if any.
    """
    unquoted_scanner = QuoteScanner()
    quoted_scanner = QuoteScanner(EARLIER)
    closed_at = NO_LINE
    for lines in chunks:
        unquoted_scanner.read(lines)
        if quoted_scanner is not unquoted_scanner:
            closed_at = dict(quoted_scanner.read(lines)).get(EARLIER, closed_at)
            quoted_scanner = (
                unquoted_scanner
                if quoted_scanner.opened == unquoted_scanner.opened
                else quoted_scanner
            )
    return {
        "lines": unquoted_scanner.seen,
        "opened_afresh": unquoted_scanner.opened,
        "closed_at": closed_at,
        "opened_after": quoted_scanner.opened,
    }


def take_first_lines(chunks: Iterable[pa.Array], count: int) -> bytes:
    """Concatenate the first ``count`` lines, each prefixed with a line feed. Consumes only the chunks it needs."""
    lines = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    return b"\n".join([b"", *itertools.islice(lines, count)])


def _joined(lines: pa.Array, first_line_no: int, spans: list[tuple[int, int]]) -> dict:
    """Build one record per span and one per remaining line, with lines numbered from ``first_line_no``."""
    is_record_start = np.ones(len(lines) + 1, bool)
    for start_line, end_line in spans:
        is_record_start[
            start_line + 1 - first_line_no : end_line + 1 - first_line_no
        ] = False
    offsets = np.flatnonzero(is_record_start)
    records = (
        pc.binary_join(pa.LargeListArray.from_arrays(offsets, lines), b"\n")
        if spans
        else lines
    )
    is_malformed, (indices, quoted_records) = np.zeros(
        len(records), bool
    ), _find_lines_with_quotes(records)
    is_malformed[indices] = ~_regex_match_mask(quoted_records, IS_RECORD)
    return {
        "line_no": first_line_no + offsets[:-1],
        "record": records,
        "broken": is_malformed,
    }


def assemble_records(
    chunks: Iterable[pa.Array], lines_to_skip: int, ends_open: bool
) -> Iterator[dict]:
    """Yield columnar batches of the records that start in a split. If ``ends_open``, the last record is partial.

    The first ``lines_to_skip`` lines belong to an earlier split's record. Lines are buffered only while a record is open.
    """
    scanner = QuoteScanner(seen=lines_to_skip)
    first_line_no = lines_to_skip
    buffer = []
    for chunk in chunks:
        buffer.append(chunk[lines_to_skip:])
        lines_to_skip = max(lines_to_skip - len(chunk), 0)
        spans = scanner.read(buffer[-1])
        flush_count = (
            scanner.seen if scanner.opened == NO_LINE else scanner.opened
        ) - first_line_no
        if flush_count:
            lines = pa.concat_arrays(buffer)
            yield _joined(lines[:flush_count], first_line_no, spans)
            first_line_no = first_line_no + flush_count
            buffer = [lines[flush_count:]]
    if first_line_no < scanner.seen:
        yield _joined(
            pa.concat_arrays(buffer),
            first_line_no,
            [(first_line_no, scanner.seen - 1)] if ends_open else [],
        )
