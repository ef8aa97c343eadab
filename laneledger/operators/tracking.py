"""Operators for carrier status messages: milestones, late reasons, tracking gaps and feed health.

A standing shuttle load can send a large share of all messages. To limit this skew, every operator
here reduces the messages map-side before shuffling by load.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.rules import is_false_or_null, first_matching_label
from laneledger.functions.text import regex_full_match
from laneledger.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    read_time,
    transit_hours,
    to_utc_date,
    utc_timestamp_literal,
)
from laneledger.operators.calendar import with_fiscal_day
from laneledger.operators.loads import primary_carrier_field
from laneledger.sources.schemas import LOAD_ID, STATUS_EVENTS, TIME

POSITION_PING_CODE = "X6"

# Maps each milestone to its EDI 214 status code and the aggregate that selects its timestamp per load.
MILESTONES = {
    "pickup_appt": ("AA", F.max),
    "pickup_arrived": ("X3", F.min),
    "actual_shipped": ("AF", F.max),
    "delivery_appt": ("AB", F.max),
    "drop_arrived": ("X1", F.min),
    "delivery_complete": ("CD", F.min),
}

# The status code on which a carrier reports the late reason for each stage.
LATE_STAGE_CODES = {"pickup": "AF", "delivery": "X1"}

# Sort columns that determine the latest version of a message, in order of precedence.
VERSION_ORDER_COLUMNS = (
    "last_updated",
    "actual_date",
    "create_date",
    "appointment_date",
    LOAD_ID,
    "detail_code",
    "status_reason_code",
    "status_reason",
)

ACCEPTED = "accepted"

# HyperLogLog sketches with 2**14 buckets have a relative standard error of about 0.8%.
SKETCH_PRECISION = 14


def aggregate_milestones(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate milestones and any ``extra_aggs`` per load ID, excluding position pings. Supports streaming."""
    code = col("detail_code")
    milestone_aggs = [
        agg_fn(when(code == status, col("actual_date"))).alias(milestone)
        for milestone, (status, agg_fn) in MILESTONES.items()
    ]
    return (
        events.where(code != POSITION_PING_CODE)
        .groupBy(LOAD_ID)
        .agg(*milestone_aggs, *extra_aggs)
        .withColumn("actual_delivery", least("drop_arrived", "delivery_complete"))
        .withColumn("transit_hrs", transit_hours("actual_shipped", "actual_delivery"))
    )


def merge_partial_milestones(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial results of ``aggregate_milestones`` into one row per load."""
    milestone_aggs = [
        agg_fn(name).alias(name)
        for name, (_, agg_fn) in MILESTONES.items()
        if name in partials.columns
    ]
    return (
        partials.groupBy(LOAD_ID)
        .agg(*milestone_aggs, *extra_aggs)
        .withColumn("actual_delivery", least("drop_arrived", "delivery_complete"))
        .withColumn("transit_hrs", transit_hours("actual_shipped", "actual_delivery"))
    )


def filter_known_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep rows whose load ID is in ``loads``; messages can reference loads missing from the warehouse."""
    return df.join(loads.select(LOAD_ID), LOAD_ID, "left_semi")


def shipment_milestones(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row per tracked load, with its appointment, pickup and delivery times and transit hours."""
    return filter_known_loads(aggregate_milestones(events), loads)


def select_reason_messages(events: DataFrame) -> DataFrame:
    """Select the load ID, stage and reason code of messages that can carry a late reason."""
    code = col("detail_code")
    stage = first_matching_label(
        {stage: code == status for stage, status in LATE_STAGE_CODES.items()}
    )
    return events.where(code.isin(*LATE_STAGE_CODES.values())).select(
        LOAD_ID, *alias_columns(stage=stage, reason_code="status_reason_code")
    )


def late_reasons(events: DataFrame) -> DataFrame:
    """Return the distinct late reasons per load and stage. Missing reasons are kept as null."""
    return select_reason_messages(events).distinct()


def tracking_gaps(events: DataFrame, loads: DataFrame, hours: float = 4) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive position pings of a load.

    Pings are pre-aggregated into time buckets of that length. No gap fits inside a bucket, so the window
    processes only a few rows per load and day, regardless of ping volume.
    """
    threshold_micros = round(hours * MICROS_PER_HOUR)
    event_micros = unix_micros("actual_date")
    buckets = (
        events.where(
            (col("detail_code") == POSITION_PING_CODE) & col("actual_date").isNotNull()
        )
        .groupBy(
            LOAD_ID,
            (event_micros - pmod(event_micros, lit(threshold_micros))).alias("slot"),
        )
        .agg(
            *alias_columns(
                first_ping=F.min("actual_date"),
                last_ping=F.max("actual_date"),
                pings=count_distinct("actual_date"),
            )
        )
    )
    load_window = Window.partitionBy(LOAD_ID).orderBy("slot")
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        buckets.withColumns(
            {
                "gap_start": lag("last_ping").over(load_window),
                "gap_end": col("first_ping"),
                "pings_before": F.sum("pings").over(preceding_window),
            }
        )
        .where(micros_between("gap_start", "gap_end") > threshold_micros)
        .select(
            LOAD_ID,
            row_number().over(load_window).alias("gap_no"),
            "gap_start",
            "gap_end",
            hours_between("gap_start", "gap_end").alias("gap_hours"),
            "pings_before",
        )
    )
    return filter_known_loads(gaps, loads)


def tracked_loads(events: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Count messages and estimate distinct loads per fiscal week, period and year.

    Messages are scanned once to build weekly HyperLogLog sketches, which are merged for periods and years.
    """
    grains = {"week": "year_week", "period": "year_period", "year": "fiscal_year"}
    weekly_sketches = (
        with_fiscal_day(
            events.select(LOAD_ID, to_utc_date("actual_date").alias("day")),
            fiscal_days,
            "day",
        )
        .where(col("year_week").isNotNull())
        .groupBy(*grains.values())
        .agg(
            *alias_columns(
                messages=count("*"),
                sketch=hll_sketch_agg(xxhash64(LOAD_ID), SKETCH_PRECISION),
            )
        )
    )
    buckets = [
        struct(*alias_columns(grain=lit(grain), bucket=bucket))
        for grain, bucket in grains.items()
    ]
    return (
        weekly_sketches.select(inline(array(*buckets)), "messages", "sketch")
        .groupBy("grain", "bucket")
        .agg(
            *alias_columns(
                messages=F.sum("messages"),
                tracked_loads=hll_sketch_estimate(hll_union_agg("sketch")),
            )
        )
    )


def deduplicate_messages(events: DataFrame) -> DataFrame:
    """Return the latest version of each message and how many times any version was received. Supports streaming."""
    return (
        events.groupBy("event_id")
        .agg(
            *alias_columns(
                newest=F.max(struct(*VERSION_ORDER_COLUMNS)), times_received=count("*")
            )
        )
        .select("event_id", "newest.*", "times_received")
        .select(*STATUS_EVENTS.names, "times_received")
    )


def daily_status(
    events: DataFrame, loads: DataFrame, late_after_hours: float = 24
) -> DataFrame:
    """Count messages, position pings and late-arriving messages per day and carrier."""
    is_late = micros_between("actual_date", "last_updated") > round(
        late_after_hours * MICROS_PER_HOUR
    )
    counts_per_load = (
        events.where(col("actual_date").isNotNull())
        .groupBy(LOAD_ID, to_utc_date("actual_date").alias("event_day"))
        .agg(
            *alias_columns(
                messages=count("*"),
                pings=count_if(col("detail_code") == POSITION_PING_CODE),
                late_messages=count_if(is_late),
                last_received=F.max("last_updated"),
            )
        )
    )
    carriers = loads.select(LOAD_ID, primary_carrier_field("scac").alias("scac"))
    return merge_daily_status(counts_per_load.join(carriers, LOAD_ID, "left"))


def merge_daily_status(counts: DataFrame) -> DataFrame:
    """Merge partial results of ``daily_status`` into one row per day and carrier."""
    sums = [F.sum(name).alias(name) for name in ("messages", "pings", "late_messages")]
    return counts.groupBy("event_day", "scac").agg(
        *sums, F.max("last_received").alias("last_received")
    )


def delivery_alerts(
    milestones: DataFrame, loads: DataFrame, as_of: str | date
) -> DataFrame:
    """Return non-cancelled loads that were delivered ``late`` or are ``overdue`` at ``as_of``."""
    active_loads = loads.where(
        ~col("master_bol_status").eqNullSafe("Cancelled")
    ).select(LOAD_ID)
    delivery_or_as_of = coalesce("actual_delivery", utc_timestamp_literal(as_of))
    alerts = milestones.where(delivery_or_as_of > col("delivery_appt")).select(
        LOAD_ID,
        first_matching_label(
            {"overdue": isnull("actual_delivery")}, default="late"
        ).alias("alert"),
        "delivery_appt",
        "actual_delivery",
        hours_between("delivery_appt", delivery_or_as_of).alias("hours_late"),
    )
    return alerts.join(active_loads, LOAD_ID)


def with_validation_outcome(extract: DataFrame) -> DataFrame:
    """Validate each row of an unparsed status extract, setting ``outcome`` to ``accepted`` or a rejection reason.

    Spreadsheets convert long IDs to scientific notation such as ``7.10000E+11``, which makes them unrecoverable.
    """
    has_valid_ids = regex_full_match(LOAD_ID, "[0-9]+") & regex_full_match(
        "event_id", "[0-9]+"
    )
    rejection_rules = {
        "broken_line": isnotnull("broken_line"),
        "damaged_id": is_false_or_null(has_valid_ids),
        "no_code": isnull("detail_code"),
        "no_time": isnull(read_time("actual_date")),
    }
    return extract.withColumn(
        "outcome", first_matching_label(rejection_rules, default=ACCEPTED)
    )


def parse_message_times(extract: DataFrame) -> DataFrame:
    """Parse the timestamp columns of a status extract."""
    timestamp_columns = [
        field.name for field in STATUS_EVENTS if field.dataType == TIME
    ]
    return extract.withColumns({name: read_time(name) for name in timestamp_columns})


def summarize_validation_outcomes(validated_extract: DataFrame) -> DataFrame:
    """Return row count, load count and time range per outcome and status code of a parsed, validated extract."""
    return validated_extract.groupBy("outcome", "detail_code").agg(
        *alias_columns(
            row_count=count("*"),
            load_count=count_distinct(LOAD_ID),
            first_actual=F.min("actual_date"),
            last_actual=F.max("actual_date"),
        )
    )
