"""Helpers for aliasing columns and accepting them by name or as expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into ``select`` columns, evaluating each field once per row.

    Spark inlines an ordinary column's expression into every filter on it, and enough copies make the
    generated code too large for the JVM to compile. Expressions inside a generator are not inlined.
    """
    return inline(array(struct_col))
