"""Declarative business rules. A rule whose condition evaluates to null does not match."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from laneledger.functions.columns import ColumnOrName, as_column

Rules = Mapping[str, Column]


def first_matching_label(rules: Rules, default: str | None = None) -> Column:
    """Return the label of the first matching rule."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Rules) -> Column:
    """Return an array of the labels of all matching rules."""
    return array_compact(
        array(*(when(condition, label) for label, condition in rules.items()))
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null. Unlike ``~condition``, the result is never null."""
    return ~condition.eqNullSafe(True)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def sign_label(
    change: ColumnOrName, decrease_label: str, increase_label: str, unchanged_label: str
) -> Column:
    """Return one of three labels based on the sign of a change."""
    change = as_column(change)
    return first_matching_label(
        {decrease_label: change < 0, increase_label: change > 0},
        default=unchanged_label,
    )
