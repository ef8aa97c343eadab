"""Origin and destination addresses of loads, with their plant, region and cost centre lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import to_signed_degrees
from laneledger.operators.joins import look_up
from laneledger.operators.loads import has_truckload_carrier
from laneledger.sources.schemas import LOAD_ID

# Maps each endpoint's column prefix to its role in the shipment.
ENDPOINT_ROLES = {"origin": "shipper", "dest": "consignee"}

# Report defaults for sites with no matching plant and states with no matching region.
PLANT_DEFAULTS = {
    "dc_name": "No DC",
    "market": "No Mrkt",
    "plant_id": "-",
    "bus_org": "-",
    "xd_flag": "-",
}
REGION_DEFAULTS = {
    "region_name": "No Region",
    "rp_region": "No Region",
    "rp_div": "No Division",
}


def is_endpoint(endpoint: str) -> Column:
    """Return whether a ``load_endpoints`` row is the given endpoint (``origin`` or ``dest``)."""
    return col("side") == ENDPOINT_ROLES[endpoint]


def has_valid_coordinates() -> Column:
    """Return whether a ``load_endpoints`` row has in-range coordinates, treating (0, 0) as missing."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def load_endpoints(addresses: DataFrame) -> DataFrame:
    """Return the shipper and consignee addresses of loads, with coordinates in signed degrees."""
    return addresses.where(
        col("shipment_addr_type").isin(*ENDPOINT_ROLES.values())
    ).select(
        LOAD_ID,
        col("shipment_addr_type").alias("side"),
        "location_code",
        "site_name",
        "address_1",
        "address_2",
        "city",
        *alias_columns(
            state="state_province",
            zip="postal_code",
            country="country_code",
            latitude=to_signed_degrees("lat_degrees", "lat_direction", negative="S"),
            longitude=to_signed_degrees("long_degrees", "long_direction", negative="W"),
        ),
        "addr_type",
    )


def get_plants_by_site_name(facilities: DataFrame) -> DataFrame:
    """Return the distinct plants for each ``site_name``, ignoring zip code."""
    return (
        facilities.select("site_name", *PLANT_DEFAULTS)
        .fillna(PLANT_DEFAULTS)
        .distinct()
    )


def with_region(
    df: DataFrame, state_regions: DataFrame, state_column: str
) -> DataFrame:
    """Add the region, reporting region and reporting division of the state in ``state_column``."""
    regions = state_regions.select(
        col("state_code").alias(state_column), *REGION_DEFAULTS
    )
    return look_up(df, regions, state_column).fillna(REGION_DEFAULTS)


def with_cost_center(
    endpoints: DataFrame, facilities: DataFrame, code_column: str = "location_code"
) -> DataFrame:
    """Add the ``cost_center`` struct of every facility whose location code matches ``code_column``, or null if none."""
    cost_center = struct(
        *alias_columns(reporting_dc="dc_report", reporting_cc="cc_report")
    )
    cost_centers = facilities.select(
        col("loc_code").alias(code_column), cost_center.alias("cost_center")
    )
    return look_up(endpoints, cost_centers, code_column)


def truckload_plants(
    loads: DataFrame, addresses: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return the distinct addresses of truckload shipments, each with its plant, market and business."""
    truckloads = loads.where(has_truckload_carrier()).select(LOAD_ID)
    sites = (
        load_endpoints(addresses).select(LOAD_ID, "side", "site_name", "zip").distinct()
    )
    return (
        look_up(
            sites.join(truckloads, LOAD_ID),
            get_plants_by_site_name(facilities),
            "site_name",
        )
        .select(
            LOAD_ID,
            "side",
            *alias_columns(address_name="site_name", postal_code="zip"),
            *PLANT_DEFAULTS,
        )
        .fillna(PLANT_DEFAULTS)
    )


def consignee_regions(addresses: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Return one row per load and destination state, with the state's region and division."""
    consignees = load_endpoints(addresses).where(is_endpoint("dest"))
    states = consignees.select(LOAD_ID, col("state").alias("state_province")).distinct()
    return with_region(states, state_regions, "state_province").select(
        LOAD_ID, "state_province", *REGION_DEFAULTS
    )


def consignee_cost_centers(addresses: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one row per load and internal destination cost centre."""
    consignees = with_cost_center(
        load_endpoints(addresses).where(is_endpoint("dest")), facilities
    )
    return (
        consignees.where(col("cost_center").isNotNull())
        .select(LOAD_ID, "cost_center.*")
        .distinct()
    )


def select_origin_and_dest(addresses: DataFrame) -> DataFrame:
    """Select the first origin and destination per load, ordered by location code, then state, with nulls last."""
    sort_key = struct(
        isnull("location_code"), "location_code", isnull("state"), "state"
    )
    first_endpoints = [
        F.min(when(is_endpoint(endpoint), sort_key)).alias(endpoint)
        for endpoint in ENDPOINT_ROLES
    ]
    fields = {
        f"{endpoint}_{field}": f"{endpoint}.{field}"
        for endpoint in ENDPOINT_ROLES
        for field in ("location_code", "state")
    }
    return (
        load_endpoints(addresses)
        .groupBy(LOAD_ID)
        .agg(*first_endpoints)
        .select(LOAD_ID, *alias_columns(**fields))
    )
