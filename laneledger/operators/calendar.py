"""The 4-4-5 fiscal calendar: years start in February and weeks start on Monday."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, nullifzero

from laneledger.functions.columns import ColumnOrName, as_column
from laneledger.operators.joins import look_up
from laneledger.sources.schemas import FISCAL_COLUMNS

# Finance's names for the twelve fiscal periods, in order.
PERIOD_NAMES = (
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
    "JAN",
)

# The aligned_period value of the week that is excluded to make a 53-week year comparable.
EXCLUDED_WEEK_MARKER = "N"

WEEKS_PER_QUARTER = 13


class YearPair(NamedTuple):
    """Two fiscal years to compare. Measure columns are suffixed with the year, e.g. ``cost_2024``."""

    base: int
    current: int

    def names(self, *measures: str) -> list[str]:
        """Return both years' column names for each measure."""
        return [f"{measure}_{year}" for measure in measures for year in self]

    def columns(self, measure: str) -> tuple[Column, Column]:
        return col(f"{measure}_{self.base}"), col(f"{measure}_{self.current}")

    def change(self, measure: str) -> Column:
        base_value, current_value = self.columns(measure)
        return current_value - base_value


DEFAULT_YEARS = YearPair(2024, 2025)


def period_number(period_name: ColumnOrName) -> Column:
    """Map a period name to its number, from 1 (``FEB``) to 12 (``JAN``); null for any other value."""
    return nullifzero(
        array_position(lit(list(PERIOD_NAMES)), as_column(period_name))
    ).cast("int")


def is_in_first_weeks(
    year_week: ColumnOrName, num_weeks: int = WEEKS_PER_QUARTER
) -> Column:
    """Check whether a week ID (``yyyyww``) falls in the first ``num_weeks`` weeks of its year."""
    return (as_column(year_week) % 100).between(1, num_weeks)


def with_fiscal_day(
    rows: DataFrame, fiscal_days: DataFrame, date_column: str
) -> DataFrame:
    """Add the fiscal columns for ``date_column``; they are null for dates outside the calendar."""
    return look_up(
        rows,
        fiscal_days.select(col("date_date").alias(date_column), *FISCAL_COLUMNS),
        date_column,
    )


def with_fiscal_week(
    rows: DataFrame, fiscal_days: DataFrame, year_column: str, week_column: str
) -> DataFrame:
    """Add the fiscal columns by year and week, deduplicating the daily calendar to avoid join fan-out."""
    weeks = fiscal_days.select(*FISCAL_COLUMNS).distinct()
    week_lookup = weeks.withColumns(
        {year_column: col("fiscal_year"), week_column: col("fiscal_week")}
    )
    return look_up(rows, week_lookup, [year_column, week_column])


def with_week_start(rows: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Add ``week_start``, the first day of ``year_week``, dropping rows whose week is not in the calendar."""
    week_starts = fiscal_days.groupBy("year_week").agg(
        F.min("date_date").alias("week_start")
    )
    return look_up(rows, week_starts, "year_week", "inner")


def with_aligned_period(rows: DataFrame, alignment: DataFrame) -> DataFrame:
    """Filter to like-for-like weeks and add the ``aligned_period`` that each week is restated to."""
    join_keys = ["fiscal_year", "fiscal_week"]
    periods = alignment.select(*join_keys, "aligned_period").where(
        col("aligned_period") != EXCLUDED_WEEK_MARKER
    )
    return look_up(rows, periods.distinct(), join_keys, "inner")
