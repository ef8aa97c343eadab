"""Export map features as newline-delimited GeoJSON, which tile builders and web maps can stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_json, when

from laneledger.functions.columns import alias_columns
from laneledger.sources.files import HadoopDirectory

# Feature styles, keyed by the path option names that web maps use.
LINE_STYLE = {"opacity": 0.8}
MARKER_STYLE = {"radius": 6, "outline": "black", "fill_opacity": 1.0}


def _build_feature_json(
    geometry_type: str, coordinates: Column, properties: list[Column | str], style: dict
) -> Column:
    return to_json(
        struct(
            *alias_columns(
                type=lit("Feature"),
                geometry=struct(
                    *alias_columns(type=lit(geometry_type), coordinates=coordinates)
                ),
                properties=struct(
                    *properties,
                    *(lit(value).alias(name) for name, value in style.items()),
                ),
            )
        )
    )


def to_geojson_lines(features_df: DataFrame, center_df: DataFrame) -> DataFrame:
    """Serialize each row as a GeoJSON feature, longitude first, and append a ``center`` feature for the map center."""
    start_point = array("lng", "lat")
    end_point = array("end_lng", "end_lat")
    properties = ["lane", "feature", "color", "width", "tooltip"]
    line_json = _build_feature_json(
        "LineString", array(start_point, end_point), properties, LINE_STYLE
    )
    marker_json = _build_feature_json("Point", start_point, properties, MARKER_STYLE)
    center_json = _build_feature_json(
        "Point", array("center_lng", "center_lat"), [], {"feature": "center", "zoom": 5}
    )
    geojson_df = features_df.select(
        when(col("feature") == "line", line_json).otherwise(marker_json).alias("value")
    )
    return geojson_df.union(center_df.dropna().select(center_json))


def write_map(features_df: DataFrame, center_df: DataFrame, output_dir: str) -> str:
    """Write the next numbered version of the map under ``output_dir`` and return its path.

    A version is complete once it contains Spark's ``_SUCCESS`` marker. Earlier versions are left unchanged.
    """
    versions = [
        int(name)
        for name in HadoopDirectory(features_df.sparkSession, output_dir).names()
        if name.isdigit()
    ]
    path = f"{output_dir}/{max(versions, default=0) + 1:06d}"
    to_geojson_lines(features_df, center_df).write.text(path)
    return path
