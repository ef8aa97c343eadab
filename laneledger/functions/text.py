"""String matching and key helpers. Matching null text yields null, so it fails a filter even when negated."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    substring_index,
    translate,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column
from laneledger.functions.rules import any_of

# Values treated as true in free-text flags.
TRUTHY_STRINGS = ("true", "t", "yes", "y", "on", "1")


def mentions(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the literal substrings, ignoring ASCII case."""
    if not substrings:
        return lit(False)
    return as_column(text).rlike("(?i)" + "|".join(map(re.escape, substrings)))


def starts_with_ignore_case(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the text starts with the literal prefix, ignoring ASCII case."""
    return as_column(text).rlike("(?i)^" + re.escape(prefix))


def regex_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches the entire text, including any trailing newline."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def matches_wildcard(text: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Check whether any pattern matches the entire text. The only wildcard is ``%`` (zero or more characters)."""
    return any_of(
        as_column(text).like(re.sub(r"([\\_])", r"\\\1", pattern))
        for pattern in patterns
    )


def is_truthy(text: ColumnOrName) -> Column:
    """Parse a free-text flag as a boolean. Never null: anything not matching ``TRUTHY_STRINGS`` is false."""
    return coalesce(
        regex_full_match(text, f"(?i) *(?:{'|'.join(TRUTHY_STRINGS)}) *"), lit(False)
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def strip_trailing_cr(line: ColumnOrName) -> Column:
    """Remove one trailing carriage return, if present."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def substring_before_dash(text: ColumnOrName) -> Column:
    """Return the text before the first dash, or the entire text if there is no dash."""
    return substring_index(text, "-", 1)


def lane_name(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Return ``origin-destination``, or null if either is null."""
    return concat(origin, lit("-"), destination)
