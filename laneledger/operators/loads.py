"""Transforms for load headers and their nested shipments, carriers, packages and activities.

Nested records are stored as arrays in each load's row, so they are processed without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    array_size,
    col,
    exists,
    explode,
    get,
    nullifzero,
    struct,
    transform,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.lists import list_mean, list_sum
from laneledger.functions.numbers import parse_number, parse_rounded_int
from laneledger.functions.times import read_date, read_time
from laneledger.operators.calendar import with_fiscal_day
from laneledger.sources.schemas import LOAD_ID

TARGET_WINDOW_COLUMNS = (
    "pickup_earliest",
    "pickup_latest",
    "drop_earliest",
    "drop_latest",
)
SHIPMENT_WEIGHT_COLUMNS = (
    "actual_weight",
    "planned_weight",
    "ordered_weight",
    "delivered_weight",
)

HEADER_COLUMNS = (
    LOAD_ID,
    "master_bol_status",
    "load_owner",
    "created_by",
    "handling_units",
    "comments",
    "pod_received",
    "proof_of_pickup",
    "shipment_created_date",
    *TARGET_WINDOW_COLUMNS,
    "report_dt",
    "fiscal_year",
    "fiscal_quarter",
    "fiscal_period",
    "fiscal_week",
    "last_updated",
)


def parse_load_times(loads: DataFrame) -> DataFrame:
    """Parse load timestamps and derive the reporting date, ``report_dt``, from the start of the drop window."""
    return loads.withColumns(
        {
            "report_dt": read_date("drop_earliest"),
            "shipment_created_date": read_time("created_date_timestamp"),
            **{
                window_col: read_time(window_col)
                for window_col in TARGET_WINDOW_COLUMNS
            },
        }
    )


def load_headers(loads: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Return one row per load, with parsed timestamps and the fiscal week of its reporting date."""
    return with_fiscal_day(parse_load_times(loads), fiscal_days, "report_dt").select(
        *HEADER_COLUMNS
    )


def shipment_fields(shipment: Column) -> dict[str, Column]:
    """Extract typed fields from a shipment struct."""
    return {
        "shipment_id": shipment["shipment_id"],
        "shipment_type": shipment["shipment_type"],
        **{
            weight_col: parse_number(shipment[weight_col])
            for weight_col in SHIPMENT_WEIGHT_COLUMNS
        },
    }


def shipment_weights(loads: DataFrame) -> DataFrame:
    """Explode loads into one row per shipment, with its four weights in pounds."""
    shipment = col("shipment")
    exploded = loads.select(LOAD_ID, explode("shipments").alias("shipment")).where(
        shipment.isNotNull()
    )
    return exploded.select(LOAD_ID, *alias_columns(**shipment_fields(shipment)))


def total_weight() -> Column:
    """Sum the actual weight of a load's shipments."""
    return list_sum(
        transform("shipments.actual_weight", lambda weight: parse_number(weight))
    )


def _is_responsible(carrier: Column) -> Column:
    return carrier["carrier_type"] == "Responsible"


def filter_responsible_carriers() -> Column:
    """Return a load's responsible carriers, excluding those that only quoted or took over a leg."""
    return F.filter("carriers", _is_responsible)


def has_truckload_carrier() -> Column:
    """Return whether any of a load's carriers, responsible or not, uses full truckload mode."""
    return array_contains("carriers.carrier_mode", "Truckload")


def carrier_fields(carrier: Column) -> dict[str, Column]:
    """Extract typed fields from a carrier struct."""
    return {
        "carrier_name": carrier["carrier_name"],
        "scac": carrier["scac"],
        "carrier_mode": carrier["carrier_mode"],
        "service_level": carrier["service_level"],
        "service_days": parse_rounded_int(carrier["service_days"]),
        "distance_miles": parse_number(carrier["distance"]),
        "mc_number": carrier["mc_number"],
        "us_dot": carrier["us_dot"],
    }


def primary_carrier_field(field: str) -> Column:
    """Return one field of a load's first responsible carrier. Unused nested fields are pruned from the scan."""
    position = array_position("carriers.carrier_type", "Responsible").cast("int")
    return get(f"carriers.{field}", position - 1)


def responsible_carriers(loads: DataFrame) -> DataFrame:
    """Explode loads into one row per responsible carrier."""
    carrier = col("carrier")
    exploded = loads.select(LOAD_ID, explode("carriers").alias("carrier")).where(
        _is_responsible(carrier)
    )
    return exploded.select(LOAD_ID, *alias_columns(**carrier_fields(carrier)))


def _has_weight(package: Column) -> Column:
    # A null weight or the exact string "0" marks a placeholder. "0.0" and unparseable weights do not.
    return package["actual_weight"] != "0"


def parse_valid_packages(*extra_fields: str) -> Column:
    """Drop placeholder packages and parse weight, dimensions and ``extra_fields`` as numbers."""
    fields = ("actual_weight", "width_in", "length_in", "height_in", *extra_fields)
    return transform(
        F.filter("packages", _has_weight),
        lambda package: struct(
            *(parse_number(package[field]).alias(field) for field in fields)
        ),
    )


def package_totals(packages: Column) -> dict[str, Column]:
    """Return the count, total weight and total volume of a ``parse_valid_packages`` array; nulls if it is empty."""
    volumes = transform(
        packages,
        lambda package: package["width_in"]
        * package["length_in"]
        * package["height_in"],
    )
    return {
        "package_count": nullifzero(array_size(packages)).cast("bigint"),
        "total_package_weight": list_sum(packages["actual_weight"]),
        "total_cubic_inches": list_sum(volumes),
    }


def package_summary(loads: DataFrame) -> DataFrame:
    """Summarize package count, weights, average dimensions and volume for each load with valid packages."""
    packages = col("packages")
    totals = package_totals(packages)
    return (
        loads.where(exists(packages, _has_weight))
        .select(LOAD_ID, parse_valid_packages("planned_weight").alias("packages"))
        .select(
            LOAD_ID,
            *alias_columns(
                package_count=totals["package_count"],
                total_package_weight=totals["total_package_weight"],
                total_planned_weight=list_sum(packages["planned_weight"]),
                avg_width=list_mean(packages["width_in"]),
                avg_length=list_mean(packages["length_in"]),
                avg_height=list_mean(packages["height_in"]),
                total_cubic_inches=totals["total_cubic_inches"],
            ),
        )
    )


def latest_activity_expr() -> Column:
    """Return a load's latest activity. Null dates rank last, and ties go to the highest array index."""

    def to_sortable_struct(activity: Column, position: Column) -> Column:
        fields = alias_columns(
            latest_activity_date=read_time(activity["create_date"]),
            position=position,
            latest_activity_type=activity["activity_type"],
            latest_activity_status=activity["activity_status"],
            activity_info=activity["activity_info"],
        )
        return when(activity.isNotNull(), struct(*fields))

    return array_max(transform("activities", to_sortable_struct))


def latest_activity(loads: DataFrame) -> DataFrame:
    """Return the latest activity for each load, omitting loads with no activities."""
    return (
        loads.where(exists("activities", lambda activity: activity.isNotNull()))
        .select(LOAD_ID, latest_activity_expr().alias("newest"))
        .select(
            LOAD_ID,
            "newest.latest_activity_type",
            "newest.latest_activity_status",
            "newest.latest_activity_date",
            "newest.activity_info",
        )
    )
