"""Lane file ingestion and lane map generation.

Lane file queries read the raw lines in ``lane_file_lines``, or the CSV files in ``csv_dir`` if given.
"""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import addresses, lane_map, plant_lanes, references
from laneledger.session import checkpoint
from laneledger.sources.csv_files import read_lane_files, split_lane_lines
from laneledger.sources.geojson import write_map
from laneledger.sources.store import Store
from laneledger.sources.tables import Source, open_tables


def _fields(spark: SparkSession, source: Source, csv_dir: str | None) -> DataFrame:
    if csv_dir:
        return read_lane_files(spark, csv_dir)
    return split_lane_lines(open_tables(spark, source).lane_file_lines)


def _write_lane_map(lanes: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    features = lane_map.lane_map_features(lanes)
    write_map(
        features,
        lane_map.map_center(lanes),
        f"{Store(lanes.sparkSession, output_dir).folder}/{name}",
    )
    return features


def lane_file_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the lane files, quarantining rows that cannot be plotted.

    Valid rows are written to the typed ``lanes`` table, and invalid rows are written with their raw values to
    ``lanes_quarantine``. Returns the union of both in the typed schema.
    """
    raw_df = checkpoint(_fields(spark, source, csv_dir))
    is_valid = lane_map.is_valid_lane_row()
    store = Store(spark, output_dir)
    valid_df = store.publish("lanes", lane_map.parse_lanes(raw_df.where(is_valid)))
    quarantined_df = store.publish("lanes_quarantine", raw_df.where(~is_valid))
    return valid_df.unionByName(lane_map.parse_lanes(quarantined_df))


def lane_map_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Return the lane map's line and marker features, and write them with the map centre as GeoJSON."""
    lanes = checkpoint(lane_map.parse_lanes(_fields(spark, source, csv_dir)))
    return _write_lane_map(lanes, output_dir, "lane_map")


def plant_lane_map(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Derive lanes originating at plants from the transport tables instead of lane files, and write them as GeoJSON."""
    tables = open_tables(spark, source)
    endpoints = addresses.load_endpoints(tables.load_addresses)
    directions = references.get_load_directions(tables.load_references)
    lanes = checkpoint(
        plant_lanes.plant_lanes(endpoints, directions, tables.facilities)
    )
    _write_lane_map(lanes, output_dir, "plant_lane_map")
    return lanes


def map_center(
    spark: SparkSession, source: Source, *, csv_dir: str | None = None
) -> DataFrame:
    """Return the centre point of the lane map."""
    return lane_map.map_center(lane_map.parse_lanes(_fields(spark, source, csv_dir)))


def lane_quality(
    spark: SparkSession, source: Source, *, csv_dir: str | None = None
) -> DataFrame:
    """Report valid and malformed lane names in the lane files, with their trailer counts."""
    return lane_map.lane_quality(lane_map.parse_lanes(_fields(spark, source, csv_dir)))
