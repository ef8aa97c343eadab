"""Service metrics from load facts: on-time performance, dwell times and transit times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    rank,
    sequence,
    struct,
    unix_date,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import ratio
from laneledger.functions.times import (
    MICROS_PER_MINUTE,
    hours_between,
    micros_between,
    to_utc_date,
)
from laneledger.operators.grouping import compute_group_stats
from laneledger.operators.joins import look_up
from laneledger.sources.schemas import LOAD_ID

# Maps each stop type to its (location, start milestone, end milestone) columns.
STOP_COLUMNS = {
    "pickup": ("origin_location_code", "pickup_arrived", "actual_shipped"),
    "delivery": ("dest_location_code", "drop_arrived", "delivery_complete"),
}

TRANSIT_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def carrier_on_time(facts: DataFrame) -> DataFrame:
    """Compute on-time performance per carrier and fiscal period, with no grace period."""
    pickup_on_time = col("pickup_arrived") <= col("pickup_appt")
    delivery_on_time = col("actual_delivery") <= col("delivery_appt")
    return facts.groupBy("scac", "fiscal_year", "fiscal_period").agg(
        *alias_columns(
            load_count=count("*"),
            pickups_measured=count(pickup_on_time),
            pickups_on_time=count_if(pickup_on_time),
            deliveries_measured=count(delivery_on_time),
            deliveries_on_time=count_if(delivery_on_time),
            on_time_share=ratio(count_if(delivery_on_time), count(delivery_on_time)),
            avg_hours_late=avg(
                when(
                    ~delivery_on_time, hours_between("delivery_appt", "actual_delivery")
                )
            ),
        )
    )


def late_reason_ranking(late_reasons: DataFrame, facts: DataFrame) -> DataFrame:
    """Rank late reasons per carrier and stage, with their load count and share. Ties get the same rank.

    Loads are aggregated first, so each window partition holds one row per reason code.
    """
    carrier_stage_window = Window.partitionBy("scac", "stage")
    return (
        late_reasons.where(col("reason_code").isNotNull())
        .join(facts.select(LOAD_ID, "scac"), LOAD_ID)
        .groupBy("scac", "stage", "reason_code")
        .agg(count("*").alias("load_count"))
        .withColumns(
            {
                "reason_share": ratio(
                    "load_count", F.sum("load_count").over(carrier_stage_window)
                ),
                "place": rank().over(carrier_stage_window.orderBy(desc("load_count"))),
            }
        )
    )


def facility_dwell(facts: DataFrame, long_stop_minutes: int = 120) -> DataFrame:
    """Compute dwell time statistics in minutes per site and stage, including an exact median."""
    stops = [
        struct(
            *alias_columns(
                location_code=site, stage=lit(stage), micros=micros_between(start, end)
            )
        )
        for stage, (site, start, end) in STOP_COLUMNS.items()
    ]
    valid_stops = facts.select(inline(array(*stops))).where(
        col("location_code").isNotNull() & (col("micros") >= 0)
    )
    keys = ["location_code", "stage"]
    return compute_group_stats(
        valid_stops, keys, "micros", above=long_stop_minutes * MICROS_PER_MINUTE
    ).select(
        *keys,
        *alias_columns(
            stops="count",
            avg_minutes=col("mean") / MICROS_PER_MINUTE,
            median_minutes=col("median") / MICROS_PER_MINUTE,
            max_minutes=col("max") / MICROS_PER_MINUTE,
            long_stops="count_above",
        ),
    )


def transit_percentiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate transit hour percentiles per state lane and mode, using mergeable quantile sketches."""
    estimates = percentile_approx(
        "transit_hrs", list(TRANSIT_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        facts.where(
            (col("transit_hrs") >= 0)
            & col("origin_state").isNotNull()
            & col("dest_state").isNotNull()
        )
        .groupBy("origin_state", "dest_state", "carrier_mode")
        .agg(
            count("*").alias("load_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(TRANSIT_PERCENTILES)
            ),
        )
    )


def loads_in_transit_daily(facts: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Count loads in transit per calendar day and mode, including the departure and delivery days.

    Each load produces two events regardless of its transit time. The running total per mode is constant
    between event days, so only those intervals, clipped to the calendar range, are exploded into days.
    """
    events = [
        struct(
            *alias_columns(
                day=to_utc_date("actual_shipped"), departures=lit(1), arrivals=lit(0)
            )
        ),
        struct(
            *alias_columns(
                day=to_utc_date("actual_delivery"), departures=lit(0), arrivals=lit(1)
            )
        ),
    ]
    event_days = (
        facts.where(col("actual_delivery") >= col("actual_shipped"))
        .select("carrier_mode", inline(array(*events)))
        .groupBy("carrier_mode", "day")
        .agg(*alias_columns(departures=F.sum("departures"), arrivals=F.sum("arrivals")))
    )
    mode_window = Window.partitionBy("carrier_mode").orderBy("day")
    calendar_start, calendar_end = (
        fiscal_days.agg(agg_fn("date_date")).scalar() for agg_fn in (F.min, F.max)
    )
    intervals = event_days.withColumns(
        {
            "overnight": F.sum(col("departures") - col("arrivals")).over(mode_window),
            "until": coalesce(date_sub(lead("day").over(mode_window), 1), "day"),
        }
    ).withColumns(
        {"start": greatest("day", calendar_start), "end": least("until", calendar_end)}
    )
    days = intervals.where(col("start") <= col("end")).select(
        "*", explode(sequence(unix_date("start"), unix_date("end"))).alias("day_number")
    )
    is_event_day = col("day_number") == unix_date("day")
    departures, arrivals = (
        when(is_event_day, col(name)).otherwise(0)
        for name in ("departures", "arrivals")
    )
    daily_counts = days.select(
        date_from_unix_date("day_number").alias("date_date"),
        "carrier_mode",
        *alias_columns(
            in_transit=col("overnight") + arrivals,
            departures=departures,
            arrivals=arrivals,
        ),
    ).where(col("in_transit") > 0)
    return look_up(
        daily_counts, fiscal_days.select("date_date"), "date_date", "left_semi"
    )
