"""Numeric parsing, safe division and exact monetary arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullifzero,
    try_divide,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column
from laneledger.functions.text import regex_full_match

AMOUNT_TYPE = "decimal(18,4)"

NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal string as a number.

    Other formats (``1,250``, ``12 lb``, ``NaN``, ``1e3``) and values that do not fit the type yield null.
    """
    text = as_column(text)
    return when(regex_full_match(text, NUMBER_PATTERN), text.try_cast(data_type))


def parse_rounded_int(text: ColumnOrName) -> Column:
    """Parse a numeric string to the nearest int, rounding half away from zero."""
    return parse_number(text, "decimal(10,0)").try_cast("int")


def to_signed_degrees(
    microdegrees: ColumnOrName, direction: ColumnOrName, negative: str
) -> Column:
    """Convert unsigned microdegrees to degrees, negated in the hemisphere given by ``negative``."""
    return parse_number(microdegrees) / when(
        as_column(direction) == negative, -1e6
    ).otherwise(1e6)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or 0 if the denominator is 0."""
    return coalesce_zero(ratio(numerator, denominator))


def positive_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if both operands are positive, otherwise null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return when((numerator > 0) & (denominator > 0), try_divide(numerator, denominator))


def relative_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the change as a fraction of ``before``, or null if ``before`` is 0."""
    return ratio(as_column(after) - as_column(before), before)


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers or decimals exactly, rounding half away from zero; null if the denominator is 0.

    Dividing first and rounding afterwards would round twice. Truncating the quotient at one extra
    digit is safe, because that digit alone determines the rounding direction. The quotient, including that digit,
    must have at most 18 digits.
    """
    guard_unit = lit(Decimal(1).scaleb(-scale - 1))
    scaled_denominator = nullifzero(as_column(denominator)) * guard_unit
    return F.round(
        call_function("div", as_column(numerator), scaled_denominator) * guard_unit,
        scale,
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an ``AMOUNT_TYPE`` column exactly over the rows matching ``where``; 0 if there are none.

    Amounts are summed as integer ten-thousandths, which is several times faster than Spark's sum of wide
    decimals. The bigint accumulator has nine times the range of the result type.
    """
    units = (as_column(amount) * 10_000).cast("bigint")
    filtered_units = units if where is None else when(where, units)
    return (coalesce_zero(F.sum(filtered_units)) * Decimal("0.0001")).cast(AMOUNT_TYPE)


def grand_total(amount: ColumnOrName) -> Column:
    """Sum amounts like ``total``, for whole-table aggregates that may overflow ``AMOUNT_TYPE``.

    Amounts published as doubles are cast back to their original four decimal places before summing.
    """
    return coalesce_zero(F.sum(as_column(amount).cast(AMOUNT_TYPE)))


def conditional_sum(amount: ColumnOrName, where: Column) -> Column:
    """Sum an amount, counting rows that do not match ``where`` as 0.

    The result is null only if every row matches ``where`` and every amount is null.
    """
    return F.sum(when(where, as_column(amount)).otherwise(0))


def format_dollars(amount: Column) -> Column:
    """Format a decimal amount as whole dollars, like ``$1235`` or ``$-7``."""
    return concat(lit("$"), amount.cast("decimal(38,0)").cast("string"))
