"""Lane trend analysis: year-over-year spend, go-live impact, cost spikes and backhaul balance."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    unix_date,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import AMOUNT_TYPE, coalesce_zero, ratio, total
from laneledger.functions.times import date_literal
from laneledger.operators.activity import is_interplant_move, is_completed_move
from laneledger.operators.calendar import (
    WEEKS_PER_QUARTER,
    DEFAULT_YEARS,
    YearPair,
    with_aligned_period,
    with_week_start,
)
from laneledger.operators.joins import look_up
from laneledger.operators.lanes import LANE_WEEK_KEYS, get_lane_go_live_dates


def aligned_period_spend(
    weekly_costs: DataFrame, alignment: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate trailer counts and spend for both years by lane and aligned period.

    ``alignment`` maps each ``fiscal_year`` and ``fiscal_week`` to its ``aligned_period``.
    """
    in_year = {year: col("fiscal_year") == year for year in years}
    return (
        with_aligned_period(
            weekly_costs.where(col("fiscal_year").isin(*years)), alignment
        )
        .groupBy("ship_lane", "aligned_period")
        .agg(
            *(
                coalesce_zero(F.sum(when(in_year[year], col("total_trailers")))).alias(
                    f"trailers_{year}"
                )
                for year in years
            ),
            *(
                total("total_spend", in_year[year]).alias(f"spend_{year}")
                for year in years
            ),
        )
        .withColumn("spend_change", years.change("spend").cast(AMOUNT_TYPE))
    )


def golive_before_after(
    weekly_fact: DataFrame,
    lane_rollouts: DataFrame,
    fiscal_days: DataFrame,
    as_of: str | date,
    window_weeks: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Compare each live lane's cube and cost per trailer in the full weeks before and after its go-live week."""
    live_lanes = (
        get_lane_go_live_dates(lane_rollouts)
        .groupBy("ship_lane")
        .agg(F.min("coload_act_go_live_dt").alias("go_live_date"))
        .where(col("go_live_date") <= date_literal(as_of))
    )
    days_since_go_live = datediff("week_start", "go_live_date")
    phases = {
        "before": days_since_go_live.between(-7 * window_weeks - 6, -7),
        "after": days_since_go_live.between(1, 7 * window_weeks),
    }
    phase_totals = (
        weekly_fact.select(
            *LANE_WEEK_KEYS, "total_trailers", "total_spend", "total_cube"
        )
        .transform(look_up, live_lanes, "ship_lane", "inner")
        .transform(with_week_start, fiscal_days)
        .where(phases["before"] | phases["after"])
        .distinct()
        .groupBy("ship_lane")
        .agg(
            *(
                F.sum(when(in_phase, col(f"total_{measure}"))).alias(
                    f"{measure}_{phase}"
                )
                for measure in ("trailers", "spend", "cube")
                for phase, in_phase in phases.items()
            )
        )
    )
    return live_lanes.join(phase_totals, "ship_lane", "left").select(
        "ship_lane",
        "go_live_date",
        *(
            coalesce_zero(f"trailers_{phase}").alias(f"trailers_{phase}")
            for phase in phases
        ),
        *(
            coalesce_zero(f"spend_{phase}").cast(AMOUNT_TYPE).alias(f"spend_{phase}")
            for phase in phases
        ),
        *(
            ratio(f"cube_{phase}", f"trailers_{phase}").alias(
                f"cube_per_trailer_{phase}"
            )
            for phase in phases
        ),
        *(
            ratio(f"spend_{phase}", f"trailers_{phase}").alias(
                f"cost_per_trailer_{phase}"
            )
            for phase in phases
        ),
    )


def lane_cost_spikes(
    weekly_costs: DataFrame,
    fiscal_days: DataFrame,
    window_weeks: int = WEEKS_PER_QUARTER,
    min_weeks: int = 4,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each lane's weekly cost per trailer to its baseline over the preceding ``window_weeks`` calendar weeks.

    A week is a spike if at least ``min_weeks`` baseline weeks had traffic and its cost per trailer exceeds
    ``factor`` times the baseline. The window holds one row per lane and week, regardless of lane volume.
    """
    trailing_window = (
        Window.partitionBy("ship_lane")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * window_weeks, -1)
    )
    trailers = col("total_trailers")
    spend = col("total_spend")
    baseline = {
        "baseline_weeks": count("*").over(trailing_window),
        "baseline_trailers": F.sum(trailers).over(trailing_window),
        "baseline_spend": F.sum(spend).over(trailing_window),
    }
    baseline_weeks, baseline_trailers, baseline_spend = map(col, baseline)
    exact_factor = Fraction(str(factor))
    exceeds_threshold = (
        spend * baseline_trailers * exact_factor.denominator
        > baseline_spend * trailers * exact_factor.numerator
    )
    return (
        with_week_start(
            weekly_costs.where(col("ship_lane").isNotNull() & (trailers > 0)),
            fiscal_days,
        )
        .withColumns(baseline)
        .select(
            "ship_lane",
            "year_week",
            "week_start",
            *alias_columns(
                cost_per_trailer=ratio(spend, trailers),
                baseline_weeks=baseline_weeks,
                baseline_cost=ratio(baseline_spend, baseline_trailers),
                is_spike=coalesce(
                    (baseline_weeks >= min_weeks) & exceeds_threshold, lit(False)
                ),
            ),
        )
    )


def lane_backhaul_balance(activity: DataFrame) -> DataFrame:
    """Count moves in each direction per plant pair and year. Unpaired moves represent empty backhauls."""
    origin = col("origin_plant_id")
    destination = col("dest_plant_id")
    a_to_b = col("moves_a_to_b")
    b_to_a = col("moves_b_to_a")
    return (
        activity.where(
            isnotnull("mode_group")
            & isnotnull("ship_year")
            & is_completed_move()
            & is_interplant_move()
        )
        .select("ship_year", "bol", origin, destination)
        .distinct()
        .groupBy(
            "ship_year",
            *alias_columns(
                plant_a=least(origin, destination),
                plant_b=greatest(origin, destination),
            ),
        )
        .agg(
            *alias_columns(
                moves_a_to_b=count_if(origin < destination),
                moves_b_to_a=count_if(origin > destination),
            )
        )
        .withColumns(
            {
                "unpaired_moves": F.abs(a_to_b - b_to_a),
                "balance": ratio(least(a_to_b, b_to_a), greatest(a_to_b, b_to_a)),
            }
        )
    )
