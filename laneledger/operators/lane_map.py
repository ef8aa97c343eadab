"""Parse raw lane file records and build the line and marker features of the lane map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import (
    coalesce_zero,
    ratio,
    ratio_or_zero,
    parse_number,
)
from laneledger.functions.rules import first_matching_label
from laneledger.functions.text import regex_full_match

COORDINATE_COLUMNS = ("from_lat", "from_lng", "to_lat", "to_lng")

# Marker colors depend on the business unit and line colors come from the file. Both have a fallback.
MARKER_COLORS = {"HDS": "yellow", "HDP": "orange"}
OTHER_MARKER_COLOR = "black"
LINE_COLORS = ("blue", "red")
OTHER_LINE_COLOR = "gray"
THINNEST_LINE, THICKEST_LINE = 1.0, 10.0


def is_valid_lane_row() -> Column:
    """Return whether a raw row has numeric coordinates. The destination may be null but not malformed."""
    is_numeric = {name: parse_number(name).isNotNull() for name in COORDINATE_COLUMNS}
    to_lat_valid, to_lng_valid = (
        isnull(name) | is_numeric[name] for name in ("to_lat", "to_lng")
    )
    return is_numeric["from_lat"] & is_numeric["from_lng"] & to_lat_valid & to_lng_valid


def parse_lanes(raw_lanes: DataFrame) -> DataFrame:
    """Parse numeric fields where possible and add the ``usable`` flag, keeping every input row."""
    return raw_lanes.select(
        "lane",
        *(parse_number(name).alias(name) for name in COORDINATE_COLUMNS),
        "colr",
        "total_trl_text",
        parse_number("total_trl_text", "int").alias("total_trl"),
        "o_bus",
        "d_bus",
        is_valid_lane_row().alias("usable"),
    )


def map_center(lanes: DataFrame) -> DataFrame:
    """Return one row with the mean latitude and longitude across origins and destinations, ignoring nulls."""
    axes = ("lat", "lng")
    counts = {axis: count(f"from_{axis}") + count(f"to_{axis}") for axis in axes}
    sums = {
        axis: coalesce_zero(F.sum(f"from_{axis}")) + coalesce_zero(F.sum(f"to_{axis}"))
        for axis in axes
    }
    return lanes.agg(
        *(ratio(sums[axis], counts[axis]).alias(f"center_{axis}") for axis in axes),
        *(counts[axis].alias(f"{axis}_values") for axis in axes),
    )


def with_min_max_scaled(
    rows: DataFrame, input_col: str, output_col: str, low: float, high: float
) -> DataFrame:
    """Add ``output_col`` as ``input_col`` min-max scaled to ``low``..``high``; ``low`` if null or constant."""
    bounds = rows.agg(
        struct(*alias_columns(least=F.min(input_col), greatest=F.max(input_col)))
    ).scalar()
    min_value, max_value = (
        col("_extent")[bound].cast("double") for bound in ("least", "greatest")
    )
    scaled = low + ratio_or_zero(
        (high - low) * (col(input_col) - min_value), max_value - min_value
    )
    return (
        rows.withColumn("_extent", bounds)
        .withColumn(output_col, scaled)
        .drop("_extent")
    )


def lane_map_features(lanes: DataFrame) -> DataFrame:
    """Build a start marker for each usable lane, plus an end marker and a line if it has a destination.

    Line width scales with the lane's trailer count.
    """
    null_double = lit(None).cast("double")

    def build_feature(
        kind: str,
        prefix: str,
        color: Column,
        tooltip: list,
        end=(null_double, null_double),
        width=null_double,
    ) -> Column:
        return struct(
            *alias_columns(
                feature=lit(kind),
                lat=f"{prefix}_lat",
                lng=f"{prefix}_lng",
                end_lat=end[0],
                end_lng=end[1],
                color=color,
                width=width,
                tooltip=concat_ws("", *tooltip),
            )
        )

    def build_marker(kind: str, prefix: str, unit_col: str) -> Column:
        color_rules = {
            color: trim(unit_col) == unit for unit, color in MARKER_COLORS.items()
        }
        return build_feature(
            kind,
            prefix,
            first_matching_label(color_rules, OTHER_MARKER_COLOR),
            [lit(f"{kind.title()}: "), unit_col],
        )

    line = build_feature(
        "line",
        "from",
        first_matching_label(
            {
                color: regex_full_match("colr", f"(?i) *{color} *")
                for color in LINE_COLORS
            },
            OTHER_LINE_COLOR,
        ),
        ["lane", lit(" ("), "total_trl_text", lit(")")],
        end=("to_lat", "to_lng"),
        width="line_width",
    )
    features = array(
        build_marker("start", "from", "o_bus"), build_marker("end", "to", "d_bus"), line
    )
    return (
        with_min_max_scaled(
            lanes, "total_trl", "line_width", THINNEST_LINE, THICKEST_LINE
        )
        .where("usable")
        .select(
            "lane",
            (isnotnull("to_lat") & isnotnull("to_lng")).alias("has_end"),
            inline(features),
        )
        .where(col("has_end") | (col("feature") == "start"))
        .drop("has_end")
    )


def lane_quality(lanes: DataFrame) -> DataFrame:
    """Count rows, lanes and trailers by lane name format. The expected format is ``origin-destination``."""
    lane = col("lane")
    format_rules = {
        "missing": lane.isNull(),
        "no_dash": ~lane.contains("-"),
        "no_ends": lane.startswith("-") & lane.endswith("-"),
        "no_origin": lane.startswith("-"),
        "no_destination": lane.endswith("-"),
    }
    return lanes.groupBy(
        first_matching_label(format_rules, default="ok").alias("lane_shape")
    ).agg(
        *alias_columns(
            row_count=count("*"),
            lane_count=count_distinct(lane),
            trailers=coalesce_zero(F.sum("total_trl")),
            unplaced_rows=count_if(isnull("to_lat") | isnull("to_lng")),
        )
    )
