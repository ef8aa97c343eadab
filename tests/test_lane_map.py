"""Tests for the lane map pipeline, from CSV parsing to GeoJSON output."""

import json

import pytest
from pytest import approx

from laneledger.plans.lane_map import queries
from laneledger.sources.store import Store
from tests.builders import (
    address,
    bag,
    make_tables,
    collect_single_row,
    plants,
    make_reference,
)
from tests.compare import assert_same_rows

# A synthetic lane file with typical spreadsheet export artifacts.
LINES = [
    "\ufeffLANE,From Lat,From Lng,To Lat,To Lng,Colr,Total_trl,O_BUS,D_BUS\r",
    'A-B,30,-80,40,-90, Blue,55, HDS,HDP,"extra, ""field"""\r',
    "\r",
    '"A--",32,-82,,,red,10,hds\r',
    "41,N/A,-70,,,red,100,HDS,HDS\r",
    '-C,34,-84,36,-86,pink,"1,204",,\r',
]


def make_lane_file_tables(spark, lines):
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_tables(spark, lane_file_lines=rows)


def test_unusable_lines_are_quarantined_with_raw_values(spark, tmp_path):
    lanes_df = queries.lane_file_load(
        spark, make_lane_file_tables(spark, LINES), tmp_path
    )
    expected = [
        ("A-B", 55, True),
        ("A--", 10, True),
        ("41", 100, False),
        ("-C", None, True),
    ]
    assert bag(lanes_df, "lane", "total_trl", "usable") == bag(expected)
    assert bag(
        Store(spark, tmp_path).open("lanes_quarantine"), "lane", "from_lat"
    ) == bag([("41", "N/A")])


def test_csv_directory_load_matches_landing_table_load(spark, tmp_path):
    lines = [*LINES, "   \r", "D\rE,30,-80", "F,30,-80,,,,,,last\r\r"]
    (tmp_path / "lanes.csv").write_bytes("\n".join(lines).encode())
    tables = make_lane_file_tables(spark, lines)
    csv_df = queries.lane_file_load(spark, tables, csv_dir=tmp_path)
    assert_same_rows(csv_df, queries.lane_file_load(spark, tables))
    assert {("   ", None), ("D\rE", None), ("F", "last\r")} < set(
        bag(csv_df, "lane", "d_bus")
    )


@pytest.mark.parametrize(
    "line", ['"A-B,30,-80', 'A"-"B,30,"-80"x,"', "A-B" + ",x" * 30_000], ids=range(3)
)
def test_malformed_line_does_not_fail_load(spark, line):
    assert (
        queries.lane_file_load(
            spark, make_lane_file_tables(spark, [LINES[0], line, LINES[1]])
        ).count()
        == 2
    )


def test_map_features_and_geojson_output(spark, tmp_path):
    features_df = queries.lane_map_features(
        spark, make_lane_file_tables(spark, LINES), tmp_path
    )
    assert bag(features_df, "feature", "color", "width", "tooltip") == bag(
        [
            ("line", "blue", 5.5, "A-B (55)"),
            ("start", "yellow", None, "Start:  HDS"),
            ("end", "orange", None, "End: HDP"),
            ("start", "black", None, "Start: hds"),
            ("line", "gray", 1.0, "-C (1,204)"),
            ("start", "black", None, "Start: "),
            ("end", "black", None, "End: "),
        ]
    )
    lines = [
        line
        for path in tmp_path.glob("lane_map/000001/part-*")
        for line in path.read_text().splitlines()
    ]
    exported = {
        feature["properties"].get("tooltip", "center"): feature
        for feature in map(json.loads, lines)
    }
    assert len(exported) == 8
    assert exported["A-B (55)"]["geometry"] == {
        "type": "LineString",
        "coordinates": [[-80, 30], [-90, 40]],
    }
    assert exported["End: HDP"]["geometry"] == {
        "type": "Point",
        "coordinates": [-90, 40],
    }
    assert exported["center"]["geometry"]["coordinates"] == approx([-82, 34.4])


def test_equal_lane_volumes_use_minimum_line_width(spark):
    features_df = queries.lane_map_features(
        spark, make_lane_file_tables(spark, [LINES[0], LINES[1], LINES[1]])
    )
    assert bag(features_df.where("feature = 'line'"), "width") == bag([(1.0,)] * 2)


def test_map_center_averages_origins_and_destinations(spark):
    center = collect_single_row(
        queries.map_center(spark, make_lane_file_tables(spark, LINES))
    )
    assert center == approx(
        {"center_lat": 34.4, "center_lng": -82, "lat_values": 5, "lng_values": 6}
    )


def test_lane_quality(spark):
    assert bag(queries.lane_quality(spark, make_lane_file_tables(spark, LINES))) == bag(
        [
            ("ok", 1, 1, 55, 0),
            ("no_destination", 1, 1, 10, 1),
            ("no_dash", 1, 1, 100, 1),
            ("no_origin", 1, 1, 0, 0),
        ]
    )


def test_plant_lane_map_counts_each_load_once(spark, tmp_path):
    def make_site(load_id, side, name, latitude):
        return address(
            load_id,
            side,
            site_name=name,
            lat_degrees=f"{latitude}000000",
            long_degrees="0",
        )

    addresses = [
        make_site(load_id, "shipper", "A", latitude)
        for load_id, latitude in zip("11234", (30, 30, 45, 0, 30))
    ]
    addresses += [
        make_site(load_id, "consignee", name, 40)
        for load_id, name in zip("1234", ("B", "B", "Shop", "B"))
    ]
    addresses += [
        make_site("5", "shipper", "Unplaced", 0),
        make_site("5", "consignee", "B", 40),
    ]
    references = [
        make_reference(load_id, "BOL", bol)
        for load_id, bol in zip("12345", ("LH1", "LH2", "STO3", "IB4", "LH5"))
    ]
    facilities = plants("A", "B", "B", "Unplaced")
    tables = make_tables(
        spark,
        load_addresses=addresses,
        load_references=references,
        facilities=facilities,
    )
    lanes_df = queries.plant_lane_map(spark, tables, tmp_path)
    assert bag(lanes_df, "lane", "from_lat", "to_lat", "total_trl", "usable") == bag(
        [
            ("A-B", 30, 40, 2, True),
            ("A--", 30, None, 1, True),
            ("Unplaced-B", None, 40, 1, False),
        ]
    )
    assert spark.read.text(f"{tmp_path}/plant_lane_map/000001").count() == 5
