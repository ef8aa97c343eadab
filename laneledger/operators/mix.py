"""The first-quarter waterfall: volume, rate and lane mix effects for lanes active in both years."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import (
    grand_total,
    coalesce_zero,
    ratio,
    ratio_or_zero,
    rounded_quotient,
    total,
)
from laneledger.operators.calendar import (
    WEEKS_PER_QUARTER,
    DEFAULT_YEARS,
    YearPair,
    is_in_first_weeks,
)
from laneledger.operators.joins import skew_join_aggregate
from laneledger.operators.waterfall import (
    LOW_CONFIDENCE,
    ConfidenceThresholds,
    cast_decimals_to_double,
    pct_changes,
    trend_labels,
    year_ratios,
)
from laneledger.session import checkpoint

# Amounts are scaled to integers before multiplying, because Spark reduces the scale of a wide decimal product.
_UNITS_PER_DOLLAR = 100_000


def lane_mix(
    weekly: DataFrame,
    years: YearPair = DEFAULT_YEARS,
    num_weeks: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Compute each lane's share of period COGS in both years, and its cost under the other year's mix.

    Covers the first ``num_weeks`` weeks of each year, and only lane-period pairs present in both. Amounts are exact.
    """
    fiscal_year = col("fiscal_year")
    measure_columns = {
        "cogs": "total_cogs",
        "cost": "total_spend",
        "cube": "total_cube",
    }
    lanes = (
        weekly.where(
            fiscal_year.isin(*years) & is_in_first_weeks("year_week", num_weeks)
        )
        .dropna(subset=["ship_lane", "fiscal_period"])
        .groupBy(col("ship_lane").alias("lane"), "fiscal_period")
        .agg(
            bool_or((fiscal_year == years.current) & col("go_live_flag")).alias(
                "go_live_flag"
            ),
            *(
                total(source_col, fiscal_year == year).alias(f"{name}_{year}")
                for name, source_col in measure_columns.items()
                for year in years
            ),
            *(
                F.sum(when(fiscal_year == year, col("total_trailers"))).alias(
                    f"trailers_{year}"
                )
                for year in years
            ),
        )
        .dropna(subset=years.names("trailers"))
    )
    # The lanes feed both the totals and the shares; checkpoint so the underlying bills are scanned only once.
    lanes = checkpoint(lanes)
    period_totals = lanes.groupBy("fiscal_period").agg(
        *(F.sum(f"cogs_{year}").alias(f"period_cogs_{year}") for year in years)
    )
    shares = {
        f"lane_mix_pct_{year}": ratio_or_zero(f"cogs_{year}", f"period_cogs_{year}")
        for year in years
    }
    (old_mix, new_mix), (old_rate, new_rate) = years.columns(
        "lane_mix_pct"
    ), years.columns("freight_pct_cogs")
    current_period_cogs = col(f"period_cogs_{years.current}")
    costs = {
        "cost_old_mix_new_rate": old_mix * current_period_cogs * new_rate,
        "cost_new_mix_old_rate": new_mix * current_period_cogs * old_rate,
        "lane_mix_effect": old_mix * current_period_cogs * new_rate
        - col(f"cost_{years.base}"),
    }
    rates = year_ratios(years, "freight_pct_cogs")
    return (
        skew_join_aggregate(lanes, period_totals, ["fiscal_period"])
        .withColumns({**rates, **shares})
        .select(*lanes.columns, *rates, *shares, *alias_columns(**costs))
    )


def lane_mix_waterfall(
    mix: DataFrame,
    years: YearPair = DEFAULT_YEARS,
    confidence: ConfidenceThresholds = ConfidenceThresholds(),
) -> DataFrame:
    """Split each cost change of ``lane_mix`` into a volume effect and a rate effect, exact to the cent.

    Both use the cost of current-year COGS at the base-year rate: the volume effect is that amount minus
    the base-year cost, and the rate effect is the cost at the current-year rate minus that amount.
    """

    def to_units(amount: Column) -> Column:
        return (amount * _UNITS_PER_DOLLAR).cast("decimal(19,0)")

    def cost_at_rate(year: int) -> Column:
        """Return a year's COGS times its rate, which equals its cost unless the rate is capped or COGS is zero."""
        cost = col(f"cost_{year}")
        cogs = col(f"cogs_{year}")
        cost_cap = when(
            col("volume_confidence") == LOW_CONFIDENCE,
            cogs * Decimal(str(confidence.rate_cap)),
        )
        return (
            when(cogs > 0, least(cost, cost_cap))
            .when(cogs < 0, greatest(cost, cost_cap))
            .otherwise(0)
        )

    base_cogs, current_cogs = years.columns("cogs")
    scaled_amounts = {
        "rated_before": to_units(cost_at_rate(years.base)),
        "rated_after": to_units(cost_at_rate(years.current)),
        "divisor": when(base_cogs != 0, to_units(base_cogs)).otherwise(1),
    }
    base_rated_cost, current_rated_cost, divisor = map(col, scaled_amounts)
    current_cogs_at_base_rate = to_units(current_cogs) * base_rated_cost
    numerators = {
        "cogs_volume_effect": current_cogs_at_base_rate
        - to_units(col(f"cost_{years.base}")) * divisor,
        "freight_rate_effect": current_rated_cost * divisor - current_cogs_at_base_rate,
    }
    effects = {
        name: rounded_quotient(numerator, divisor * _UNITS_PER_DOLLAR, 2)
        for name, numerator in numerators.items()
    }
    per_trailer = {
        f"{name}_per_trailer_{year}": coalesce_zero(
            rounded_quotient(f"{name}_{year}", f"trailers_{year}", 2)
        )
        for name in ("cost", "cube")
        for year in years
    }
    return cast_decimals_to_double(
        mix.withColumn("volume_confidence", confidence.label(years))
        .withColumns(
            {**scaled_amounts, **pct_changes(years, "cogs", "cost", "trailers")}
        )
        .select(
            "lane",
            "fiscal_period",
            "go_live_flag",
            "volume_confidence",
            *years.names("cogs"),
            "cogs_pct_change",
            *years.names("cost"),
            years.change("cost").alias("total_cost_diff"),
            "cost_pct_change",
            *years.names("lane_mix_pct"),
            "lane_mix_effect",
            *years.names("freight_pct_cogs"),
            *alias_columns(**effects),
            *years.names("trailers"),
            "trailers_pct_change",
            *alias_columns(**per_trailer, **trend_labels(years)),
        )
    )


def golive_period_summary(
    mix_waterfall: DataFrame, num_periods: int = 10, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Compare COGS, cost and effects of go-live and other lanes for the first ``num_periods`` periods."""
    effects = {
        "volume_effect": "cogs_volume_effect",
        "rate_effect": "freight_rate_effect",
        "lane_mix_effect": "lane_mix_effect",
    }

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        columns = {}
        for measure in ("cogs", "cost"):
            base, current = (
                grand_total(when(condition, amount))
                for amount in years.columns(measure)
            )
            columns |= dict(zip(years.names(measure), (base, current))) | {
                f"{measure}_change": current - base
            }
        for year in years:
            columns[f"freight_pct_{year}"] = ratio(
                columns[f"cost_{year}"], columns[f"cogs_{year}"]
            )
        for name, source_col in effects.items():
            columns[name] = coalesce_zero(F.sum(when(condition, col(source_col))))
        return [
            column.cast("double").alias(f"{prefix}_{name}")
            for name, column in columns.items()
        ]

    is_live = col("go_live_flag")
    return (
        mix_waterfall.groupBy("fiscal_period")
        .agg(
            *build_aggregates("golive", is_live),
            *build_aggregates("nongolive", ~is_live),
        )
        .orderBy("fiscal_period")
        .limit(num_periods)
    )
