"""Lane map data derived from the transport tables, so that no spreadsheet is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.rules import first_matching_label
from laneledger.functions.text import lane_name
from laneledger.operators.addresses import (
    PLANT_DEFAULTS,
    ENDPOINT_ROLES,
    is_endpoint,
    has_valid_coordinates,
)
from laneledger.operators.grouping import max_row_per_key
from laneledger.operators.joins import look_up
from laneledger.session import materialize
from laneledger.sources.schemas import LOAD_ID

# The map line colour for each direction of movement between company sites.
DIRECTION_COLORS = {"LH": "blue", "STO": "red"}


def _resolve_plant_locations(plant_addresses: DataFrame) -> DataFrame:
    """Return each plant's most frequent combination of valid coordinates and business org, ignoring outliers."""
    location_counts = (
        plant_addresses.where(has_valid_coordinates())
        .groupBy("plant_id", "latitude", "longitude", "bus_org")
        .count()
    )
    return max_row_per_key(location_counts, ["plant_id"], first_by=["count"]).drop(
        "count"
    )


def plant_lanes(
    endpoints: DataFrame, directions: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return one row per lane and direction originating at a plant, with the schema of a loaded lane file.

    ``directions`` holds the ``direction`` of each load. A load counts as one trailer, however many addresses it
    has: if the addresses or the facility list map an endpoint to several plants, the maximum id is used. Lanes
    whose origin has no valid coordinates are returned with ``usable`` set to false, as they cannot be drawn.
    """
    plant_facilities = facilities.select("site_name", "plant_id", "bus_org").where(
        isnotnull("plant_id")
    )
    plant_addresses = look_up(
        endpoints,
        max_row_per_key(plant_facilities, ["site_name"]),
        "site_name",
        "inner",
    )
    plant_locations = materialize(_resolve_plant_locations(plant_addresses))
    direction = col("direction")
    color_conditions = {
        color: direction == name for name, color in DIRECTION_COLORS.items()
    }
    return (
        plant_addresses.groupBy(LOAD_ID)
        .agg(
            *(
                F.max(when(is_endpoint(endpoint), col("plant_id"))).alias(endpoint)
                for endpoint in ENDPOINT_ROLES
            )
        )
        .where(isnotnull("origin"))
        .join(directions.where(direction.isin(*DIRECTION_COLORS)), LOAD_ID)
        .groupBy(*ENDPOINT_ROLES, direction)
        .count()
        .transform(
            look_up,
            plant_locations.toDF("origin", "from_lat", "from_lng", "o_bus"),
            "origin",
        )
        .transform(
            look_up, plant_locations.toDF("dest", "to_lat", "to_lng", "d_bus"), "dest"
        )
        .select(
            lane_name(
                "origin", coalesce("dest", lit(PLANT_DEFAULTS["plant_id"]))
            ).alias("lane"),
            direction,
            "from_lat",
            "from_lng",
            "to_lat",
            "to_lng",
            *alias_columns(
                colr=first_matching_label(color_conditions),
                total_trl_text=col("count").cast("string"),
                total_trl="count",
            ),
            "o_bus",
            "d_bus",
            isnotnull("from_lat").alias("usable"),
        )
    )
