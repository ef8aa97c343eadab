"""Forecast weekly trailer counts per lane for the next quarter.

A single lane is too noisy to estimate seasonality, and network totals say little about an individual lane. Each
lane's level is therefore estimated from its last two quarters, and seasonality from all regular lanes a year earlier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnotnull, posexplode, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.operators.calendar import WEEKS_PER_QUARTER
from laneledger.session import checkpoint

# Weight of the second most recent quarter in a lane's level.
EARLIER_QUARTER_WEIGHT = 0.5

# Additive smoothing for quarter-over-quarter ratios, so low volumes shrink toward no seasonality.
SEASON_PRIOR_TRAILERS = 100


def forecast_lane_trailers(
    weekly_costs: DataFrame,
    fiscal_year: int,
    last_known_week: int,
    min_active_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual trailer counts per regular lane for the 13 weeks after ``last_known_week``.

    A lane is regular if it was active in at least ``min_active_weeks`` weeks of the year to date. Data after
    ``last_known_week`` does not leak into the forecast.
    """
    if not 2 * WEEKS_PER_QUARTER <= last_known_week <= 3 * WEEKS_PER_QUARTER:
        raise ValueError(
            "The forecast needs two quarters of the year behind it and one ahead"
        )
    week = col("fiscal_week")
    trailers = col("total_trailers")
    is_current_year, is_prior_year = (
        col("fiscal_year") == year for year in (fiscal_year, fiscal_year - 1)
    )

    def sum_quarter_trailers(year_filter: Column, quarter_offset: int) -> Column:
        end_week = last_known_week + quarter_offset * WEEKS_PER_QUARTER
        return coalesce_zero(
            F.sum(
                when(
                    year_filter
                    & week.between(end_week - WEEKS_PER_QUARTER + 1, end_week),
                    trailers,
                )
            )
        )

    quarter_totals = {
        "recent": sum_quarter_trailers(is_current_year, 0),
        "earlier": sum_quarter_trailers(is_current_year, -1),
        "recent_last_year": sum_quarter_trailers(is_prior_year, 0),
        "coming_last_year": sum_quarter_trailers(is_prior_year, 1),
    }
    forecast_weeks = range(last_known_week + 1, last_known_week + WEEKS_PER_QUARTER + 1)
    actuals = array(
        *(
            F.sum(when(is_current_year & (week == week_number), trailers))
            for week_number in forecast_weeks
        )
    )
    active_weeks = count_if(
        is_current_year & week.between(1, last_known_week) & (trailers > 0)
    )
    regular_lanes = checkpoint(
        weekly_costs.where(isnotnull("ship_lane") & (is_current_year | is_prior_year))
        .groupBy("ship_lane")
        .agg(
            *alias_columns(active_weeks=active_weeks, actuals=actuals, **quarter_totals)
        )
        .where(col("active_weeks") >= min_active_weeks)
    )

    network_totals = regular_lanes.agg(
        *(
            (coalesce_zero(F.sum(name)) + SEASON_PRIOR_TRAILERS).alias(name)
            for name in quarter_totals
        )
    ).first()
    effective_weeks = WEEKS_PER_QUARTER * (
        1 + EARLIER_QUARTER_WEIGHT * network_totals.earlier / network_totals.recent
    )
    level = (col("recent") + EARLIER_QUARTER_WEIGHT * col("earlier")) / effective_weeks
    seasonal_factor = network_totals.coming_last_year / network_totals.recent_last_year
    return regular_lanes.select(
        "*", posexplode("actuals").alias("position", "actual")
    ).select(
        "ship_lane",
        *alias_columns(
            fiscal_week=col("position") + forecast_weeks.start,
            actual_trailers=coalesce_zero("actual"),
            forecast_trailers=level * seasonal_factor,
        ),
    )
