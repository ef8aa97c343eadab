"""Year-over-year freight cost waterfall per lane: volume, leverage, trailer rate and utilization effects.

Sums stay exact decimals until the last step, so rounding errors cannot affect thresholds or trend
labels. ``cast_decimals_to_double`` converts a result to its output types.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    least,
    lit,
    row_number,
    sign,
    when,
)
from pyspark.sql.types import DecimalType

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import (
    coalesce_zero,
    ratio_or_zero,
    relative_change,
    total,
)
from laneledger.functions.rules import first_matching_label, sign_label
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.lanes import COMPLETE_DATA, COST_MEASURES

AMOUNT_COLUMNS = ("cogs", "lh_cogs", "sto_cogs", *COST_MEASURES, "cube", "weight")

# Each ratio's numerator and denominator.
RATIOS = {
    "freight_pct_cogs": ("cost", "cogs"),
    "cost_per_trailer": ("cost", "trailers"),
    "cube_per_trailer": ("cube", "trailers"),
}

LOW_CONFIDENCE = "Low"


class ConfidenceThresholds(NamedTuple):
    """Minimum COGS required in both years for each level of confidence in a lane's freight rate.

    Below ``medium_from``, a single outlier bill can distort the rate, so it is capped at ``rate_cap``.
    """

    medium_from: float = 10_000
    high_from: float = 50_000
    rate_cap: float = 0.5

    def label(self, years: YearPair) -> Column:
        min_cogs = least(*years.columns("cogs"))
        levels = {
            LOW_CONFIDENCE: min_cogs < self.medium_from,
            "Medium": min_cogs < self.high_from,
        }
        return first_matching_label(levels, default="High")


# Disables the rate cap: no lane has low confidence, so the effects are unadjusted.
UNCAPPED_THRESHOLDS = ConfidenceThresholds(medium_from=-math.inf)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def year_ratios(years: YearPair, *ratios: str) -> dict[str, Column]:
    """Build the named ``RATIOS`` columns for both years. A zero denominator yields 0."""
    return {
        f"{name}_{year}": ratio_or_zero(
            *(f"{operand}_{year}" for operand in RATIOS[name])
        )
        for name in ratios
        for year in years
    }


def pct_changes(years: YearPair, *measures: str) -> dict[str, Column]:
    return {
        f"{measure}_pct_change": relative_change(*years.columns(measure))
        for measure in measures
    }


def trend_labels(years: YearPair) -> dict[str, Column]:
    """Label the trends in cost and in cost as a share of COGS. Shares are compared by cross-multiplication."""
    (cost_before, cost_after), (cogs_before, cogs_after) = years.columns(
        "cost"
    ), years.columns("cogs")
    change_sign = sign(cost_after * cogs_before - cost_before * cogs_after) * sign(
        cogs_before * cogs_after
    )
    share_change = when((cogs_before != 0) & (cogs_after != 0), change_sign).otherwise(
        years.change("freight_pct_cogs")
    )
    return {
        "cost_trend": sign_label(
            years.change("cost"), "Savings", "Cost Increase", "No Change"
        ),
        "efficiency_trend": sign_label(
            share_change,
            "Improved Efficiency",
            "Decreased Efficiency",
            "No Change in Efficiency",
        ),
    }


def pivot_years(cost_volume: DataFrame, years: YearPair = DEFAULT_YEARS) -> DataFrame:
    """Pivot both years of ``cost_volume_match`` into columns per lane and period, keeping amounts exact.

    Measures default to 0 for a year with no rows. Rows with a null lane or period are not comparable
    across years, so each year keeps its own row.
    """
    lane = col("lane")
    fiscal_year = col("fiscal_year")

    def value_for_year(year: int, name: str) -> Column:
        return when(fiscal_year == year, col(name))

    pivoted = (
        cost_volume.withColumnsRenamed(
            {"ship_lane": "lane", "cube_ft": "cube", "weight_lb": "weight"}
        )
        .groupBy(
            lane,
            "fiscal_period",
            when(lane.isNull() | isnull("fiscal_period"), fiscal_year),
        )
        .agg(
            *(
                F.max(value_for_year(year, "data_status")).alias(f"status_{year}")
                for year in years
            ),
            *(
                F.max(value_for_year(year, "go_live_flag")).alias(f"live_{year}")
                for year in years
            ),
            *(
                total(value_for_year(year, name)).alias(f"{name}_{year}")
                for name in AMOUNT_COLUMNS
                for year in years
            ),
            *(
                coalesce_zero(F.sum(value_for_year(year, "trailers"))).alias(
                    f"trailers_{year}"
                )
                for year in years
            ),
        )
    )
    base_status, current_status = years.columns("status")
    completeness_rules = {
        "Complete": (base_status == COMPLETE_DATA) & (current_status == COMPLETE_DATA),
        f"{years.current} Only": base_status.isNull() | lane.isNull(),
        f"{years.base} Only": current_status.isNull(),
    }
    return pivoted.select(
        lane,
        "fiscal_period",
        coalesce(*reversed(years.columns("live"))).alias("go_live_flag"),
        *(
            coalesce(f"status_{year}", lit(f"Missing {year}")).alias(
                f"data_status_{year}"
            )
            for year in years
        ),
        first_matching_label(completeness_rules, default="Partial Data").alias(
            "data_completeness"
        ),
        *years.names(*AMOUNT_COLUMNS, "trailers"),
        *alias_columns(**year_ratios(years, *RATIOS)),
    )


def lane_cost_waterfall(
    year_pairs: DataFrame,
    years: YearPair = DEFAULT_YEARS,
    confidence: ConfidenceThresholds = ConfidenceThresholds(),
) -> DataFrame:
    """Decompose each cost change in the output of ``pivot_years`` into its drivers.

    The volume effect is the COGS change at the base-year rate; leverage is the rate change on current-year COGS.
    Leverage splits further into trailer rate and trailer utilization. ``waterfall_residual`` is the
    unexplained change, which occurs only with low confidence; ``waterfall_check`` subtracts both
    leverage and its two components.
    """
    is_low_confidence = col("volume_confidence") == LOW_CONFIDENCE
    rates = {
        f"rate_{year}": when(
            is_low_confidence, least(share, lit(confidence.rate_cap))
        ).otherwise(share)
        for year, share in zip(years, years.columns("freight_pct_cogs"))
    }
    effects = {
        "total_cost_diff": years.change("cost"),
        "cogs_volume_effect": years.change("cogs") * col(f"rate_{years.base}"),
        "fcogs_leverage": col(f"cogs_{years.current}") * years.change("rate"),
        "cost_per_trailer_rate_impact": years.change("cost_per_trailer")
        * col(f"trailers_{years.current}"),
    }
    cost_change, volume, leverage, trailer_rate = map(col, effects)
    residuals = {
        "mvl_util_impact": F.round(leverage - trailer_rate, 4),
        "waterfall_check": F.round(cost_change - volume - 2 * leverage, 4),
        "waterfall_residual": F.round(cost_change - volume - leverage, 4),
    }
    changes = pct_changes(
        years,
        "cogs",
        "lh_cogs",
        "sto_cogs",
        "cost",
        "lh_cost",
        "sto_cost",
        "cube",
        "weight",
        "trailers",
        "cube_per_trailer",
    )
    trends = trend_labels(years)

    def yoy_columns(*measures: str) -> list[str]:
        return [
            name
            for measure in measures
            for name in (*years.names(measure), f"{measure}_pct_change")
        ]

    return cast_decimals_to_double(
        year_pairs.withColumn("volume_confidence", confidence.label(years))
        .withColumns(rates)
        .withColumns(effects)
        .withColumns({**residuals, **changes, **trends})
        .select(
            "lane",
            "fiscal_period",
            "go_live_flag",
            *years.names("data_status"),
            "data_completeness",
            "volume_confidence",
            *yoy_columns("cogs", "lh_cogs", "sto_cogs"),
            *years.names("cost"),
            "total_cost_diff",
            "cost_pct_change",
            *years.names(*COST_MEASURES[1:]),
            "lh_cost_pct_change",
            "sto_cost_pct_change",
            *yoy_columns("cube", "weight"),
            *years.names("freight_pct_cogs"),
            "cogs_volume_effect",
            "fcogs_leverage",
            "cost_per_trailer_rate_impact",
            *residuals,
            *yoy_columns("trailers"),
            *years.names("cost_per_trailer"),
            *yoy_columns("cube_per_trailer"),
            *trends,
        )
    )


def _presentation_order() -> list[Column]:
    """Return the sort order: live lanes first; then Medium, Low and High confidence; then largest absolute change."""
    return [
        desc("go_live_flag"),
        desc("volume_confidence"),
        F.abs("total_cost_diff").desc(),
        asc_nulls_last("lane"),
    ]


def sort_for_presentation(waterfall: DataFrame) -> DataFrame:
    """Sort either waterfall by fiscal period, then in presentation order."""
    return waterfall.orderBy(asc_nulls_last("fiscal_period"), *_presentation_order())


def top_cost_moves(
    waterfall: DataFrame, count: int, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return the top ``count`` lanes per period in presentation order. Each task keeps only its local top rows."""
    rank = row_number().over(
        Window.partitionBy("fiscal_period").orderBy(*_presentation_order())
    )
    return (
        waterfall.dropna(subset=["lane", "fiscal_period"])
        .select(
            "fiscal_period",
            rank.alias("place"),
            "lane",
            "go_live_flag",
            "volume_confidence",
            *years.names("cost"),
            "total_cost_diff",
            "cost_trend",
        )
        .where(col("place") <= count)
    )
