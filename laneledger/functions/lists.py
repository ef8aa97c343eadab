"""Per-row aggregates over array columns. Like their SQL equivalents, they ignore nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    lit,
    try_divide,
)

from laneledger.functions.columns import ColumnOrName


def list_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles, or null if it has no non-null values."""
    return aggregate(
        values,
        lit(None).cast("double"),
        lambda acc, value: coalesce(acc + value, acc, value),
    )


def list_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, or null if it has no non-null values."""
    return try_divide(list_sum(values), array_size(array_compact(values)))
