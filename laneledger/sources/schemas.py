"""Required schemas for the source tables.

The transport system lands numbers and timestamps as strings, and IDs remain strings throughout to
preserve leading zeros. Operators parse these strings where they need a typed value.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
DAY = DateType()
TIME = TimestampType()

LOAD_ID = "master_bol_id"

FISCAL_COLUMNS = (
    "fiscal_year",
    "fiscal_half",
    "fiscal_quarter",
    "fiscal_period",
    "fiscal_week",
    "year_quarter",
    "year_period",
    "year_week",
)

GO_LIVE_DATES = (
    "dly_sto_pln_go_live_dt",
    "dly_sto_act_go_live_dt",
    "coload_pln_go_live_dt",
    "coload_act_go_live_dt",
    "route_sort_pln_go_live_dt",
    "route_sort_act_go_live_dt",
)


class SchemaError(ValueError):
    """Raised when a source is missing columns required by its declared schema."""

    def __init__(self, missing: dict[str, list[str]]):
        super().__init__(
            "; ".join(
                f"{source} lacks the columns {', '.join(names)}"
                for source, names in missing.items()
            )
        )
        self.missing = missing


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _make_struct_array_field(name: str, *string_fields: str) -> list[StructField]:
    return _make_fields(ArrayType(StructType(_make_fields(TEXT, *string_fields))), name)


LOADS = StructType(
    _make_fields(
        TEXT,
        LOAD_ID,
        "master_bol_status",
        "load_owner",
        "created_by",
        "handling_units",
        "comments",
    )
    + _make_fields(TEXT, "pod_received", "proof_of_pickup", "created_date_timestamp")
    + _make_fields(
        TEXT, "pickup_earliest", "pickup_latest", "drop_earliest", "drop_latest"
    )
    + _make_fields(TIME, "last_updated")
    + _make_struct_array_field(
        "shipments",
        "shipment_id",
        "shipment_type",
        "actual_weight",
        "planned_weight",
        "ordered_weight",
        "delivered_weight",
    )
    + _make_struct_array_field(
        "carriers",
        "carrier_type",
        "carrier_name",
        "scac",
        "carrier_mode",
        "service_level",
        "service_days",
        "distance",
        "mc_number",
        "us_dot",
    )
    + _make_struct_array_field(
        "packages",
        "actual_weight",
        "planned_weight",
        "width_in",
        "length_in",
        "height_in",
    )
    + _make_struct_array_field(
        "activities", "activity_type", "activity_status", "create_date", "activity_info"
    )
)

LOAD_ADDRESSES = StructType(
    _make_fields(
        TEXT,
        LOAD_ID,
        "shipment_addr_type",
        "location_code",
        "site_name",
        "address_1",
        "address_2",
    )
    + _make_fields(TEXT, "city", "state_province", "postal_code", "country_code")
    + _make_fields(
        TEXT,
        "lat_degrees",
        "lat_direction",
        "long_degrees",
        "long_direction",
        "addr_type",
    )
)

LOAD_REFERENCES = StructType(
    _make_fields(TEXT, LOAD_ID, "ref_level", "reference_type", "reference_info")
)

STATUS_EVENTS = StructType(
    _make_fields(TEXT, "event_id", LOAD_ID, "detail_code")
    + _make_fields(TIME, "create_date", "appointment_date", "actual_date")
    + _make_fields(TEXT, "status_reason", "status_reason_code")
    + _make_fields(TIME, "last_updated")
)

PRICE_CHARGES = StructType(
    _make_fields(
        TEXT,
        LOAD_ID,
        "invoice_queue",
        "reason_code",
        "invoice_number",
        "invoice_date",
        "extract_date",
    )
    + _make_fields(TEXT, "invoice_weight", "total_amount", "settlement_total")
    + _make_fields(TEXT, "charge_type", "charge_description", "charge_amount")
)

FREIGHT_BILLS = StructType(
    _make_fields(TEXT, "feed", "bol", "po_number", "pro_number", "bu")
    + _make_fields(INT, "ship_year")
    + _make_fields(TEXT, "ship_period")
    + _make_fields(INT, "ship_week")
    + _make_fields(DAY, "create_date", "actual_ship")
    + _make_fields(TEXT, "origin_name", "origin_zip", "origin_code", "origin_cc")
    + _make_fields(TEXT, "dest_name", "dest_zip", "dest_code", "dest_cc")
    + _make_fields(TEXT, "division", "region_name", "network_name")
    + _make_fields(TEXT, "scac", "carrier_mode", "gl_account_match", "invoice_match")
    + _make_fields(DecimalType(18, 4), "settlement_total")
    + _make_fields(TEXT, "invoice_number")
    + _make_fields(DAY, "invoice_date")
    + _make_fields(TEXT, "invoice_gl")
    + _make_fields(DecimalType(18, 4), "invoice_weight")
)

LANE_VOLUMES = StructType(
    _make_fields(TEXT, "feed", "origin_plant_id", "dest_plant_id", "mode_group")
    + _make_fields(INT, *FISCAL_COLUMNS)
    + _make_fields(DecimalType(18, 6), "cube_ft", "cogs", "weight_lb")
)

LANE_FILE_LINES = StructType(
    _make_fields(LongType(), "file_id")
    + _make_fields(INT, "line_no")
    + _make_fields(TEXT, "line_text")
)

# The first nine fields of a lane file, in file order.
LANE_FILE_FIELDS = StructType(
    _make_fields(TEXT, "lane", "from_lat", "from_lng", "to_lat", "to_lng")
    + _make_fields(TEXT, "colr", "total_trl_text", "o_bus", "d_bus")
)

FACILITIES = StructType(
    _make_fields(
        TEXT,
        "site_name",
        "zip_5",
        "dc_name",
        "market",
        "plant_id",
        "bus_org",
        "xd_flag",
    )
    + _make_fields(
        TEXT,
        "sto_transactional_id",
        "lh_transactional_id",
        "loc_code",
        "dc_report",
        "cc_report",
    )
)

FISCAL_DAYS = StructType(
    _make_fields(DAY, "date_date")
    + _make_fields(INT, *FISCAL_COLUMNS)
    + _make_fields(TEXT, "aligned_period")
)

STATE_REGIONS = StructType(
    _make_fields(
        TEXT,
        "state_code",
        "state_name",
        "region_name",
        "division",
        "rp_region",
        "rp_div",
    )
    + _make_fields(INT, "reg_seq", "div_seq")
)

LANE_ROLLOUTS = StructType(
    _make_fields(TEXT, "ship_dc", "dest_dc") + _make_fields(DAY, *GO_LIVE_DATES)
)

SCHEMAS = {
    "loads": LOADS,
    "load_addresses": LOAD_ADDRESSES,
    "load_references": LOAD_REFERENCES,
    "status_events": STATUS_EVENTS,
    "price_charges": PRICE_CHARGES,
    "freight_bills": FREIGHT_BILLS,
    "lane_volumes": LANE_VOLUMES,
    "lane_file_lines": LANE_FILE_LINES,
    "facilities": FACILITIES,
    "fiscal_days": FISCAL_DAYS,
    "state_regions": STATE_REGIONS,
    "lane_rollouts": LANE_ROLLOUTS,
}

# Large published tables are partitioned by the year column that readers filter on.
PARTITION_COLUMNS = {
    "shipment_master": ("fiscal_year",),
    "sto_activity": ("ship_year",),
    "linehaul_activity": ("ship_year",),
    "interfacility_weekly": ("fiscal_year",),
}


def find_missing_columns(actual: StructType, expected: StructType) -> Iterator[str]:
    """Yield the expected columns and array-of-struct fields missing from ``actual``, ignoring case."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    for field in expected:
        if field.name not in actual_types:
            yield field.name
        elif isinstance(field.dataType, ArrayType):
            element_type = getattr(actual_types[field.name], "elementType", None)
            element_type = (
                element_type if isinstance(element_type, StructType) else StructType()
            )
            for name in find_missing_columns(element_type, field.dataType.elementType):
                yield f"{field.name}.{name}"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the declared columns of ``table``, casting non-array columns to their declared types."""
    expected = SCHEMAS[table]
    if df.schema == expected:
        return df
    if missing := list(find_missing_columns(df.schema, expected)):
        raise SchemaError({table: missing})

    def cast_column(field: StructField):
        column = col(field.name)
        return (
            column
            if isinstance(field.dataType, ArrayType)
            else column.cast(field.dataType)
        )

    return df.select(*(cast_column(field).alias(field.name) for field in expected))
