"""Test graph algorithms and fuzzy matching against brute force, and vendor resolution against ground truth."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from laneledger.operators import graph, joins
from laneledger.operators.grouping import compute_group_stats
from laneledger.operators.spelling import fuzzy_match_names
from laneledger.plans.network.queries import (
    po_linked_loads,
    vendor_lanes,
    vendor_resolution,
)
from laneledger.plans.sql import render_equivalent_sql
from tests.builders import (
    address,
    bag,
    load,
    make_tables,
    collect_dicts,
    make_reference,
)
from tests.compare import assert_same_rows, connect_duckdb


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def groups(labels: dict) -> set[frozenset]:
    return {
        frozenset(item for item in labels if labels[item] == label)
        for label in set(labels.values())
    }


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, spark_settings):
    """Run a test with the default settings, and again with broadcast joins disabled."""
    settings = {}
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with spark_settings(settings):
        yield


def test_connected_components_across_many_small_blocks(spark, spark_settings):
    rng = random.Random(3)
    shuffled_nodes = [f"s{i}" for i in rng.sample(range(400), 400)]
    edges = [
        *pairwise(f"c{i:04d}" for i in range(1500)),
        *pairwise(shuffled_nodes),
        *(("hub", f"h{i}") for i in range(1000)),
        *((f"r{rng.randrange(500)}", f"r{rng.randrange(500)}") for _ in range(300)),
        ("loop", "loop"),
        ("", "é"),
        ("é", ""),
        ("x\0a", "y"),
        ("x\0b", "z"),
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = expected[left] | expected[right]
        expected.update(dict.fromkeys(merged, merged))

    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_dicts(
            graph.connected_components(
                make_df(spark, edges, "a", "b"), edges_per_block=100
            )
        )
    assert len(actual) == len(expected)
    assert groups({row["node"]: row["component"] for row in actual}) == set(
        map(frozenset, expected.values())
    )


def test_loads_are_linked_only_by_po_numbers(spark):
    po_lists = {
        "9": "100001 RTN",
        "10": "100001/100002",
        "11": "100002,100002",
        "12": "0100001 RTN",
        "13": "12345",
    }
    rows = [
        make_reference(load_id, "PO Number", text, "shipment")
        for load_id, text in po_lists.items()
    ]
    result_df = po_linked_loads(spark, make_tables(spark, load_references=rows * 2))
    assert bag(result_df) == bag(
        [("9", "10", 3, 2), ("10", "10", 3, 2), ("11", "10", 3, 2), ("12", "12", 1, 1)]
    )


@pytest.mark.usefixtures("either_join")
def test_pagerank_matches_matrix_power_iteration(spark):
    num_nodes, iterations = 12, 7
    weights = np.random.default_rng(1).integers(-8, 4, (num_nodes, num_nodes)).clip(0)
    weights[:3], weights[:, 3], weights[3, :3] = 0, 0, 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / out_weights.clip(1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edges = [
        (str(source), str(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    actual = collect_dicts(
        graph.compute_pagerank(
            make_df(spark, edges, "source", "target", "weight"), 0.85, iterations
        )
    )
    assert {int(row["node"]): row["score"] for row in actual} == approx(
        dict(enumerate(scores))
    )


@pytest.mark.usefixtures("either_join")
def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(14)]
    edge_costs = {
        tuple(rng.sample(nodes[:6], 2)): Decimal(rng.choice(["0.00", "1.10", "2.20"]))
        for _ in range(14)
    }
    edge_costs |= dict.fromkeys(pairwise(nodes[5:]), Decimal("0.10")) | {
        (nodes[5], nodes[-1]): Decimal("9.99")
    }
    shortest = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    for via, source, target in product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )

    edges_df = make_df(
        spark,
        [(*pair, cost) for pair, cost in edge_costs.items()],
        "source",
        "target",
        "cost",
    )
    result_df = graph.all_pairs_shortest_paths(
        edges_df.withColumn("cost", edges_df.cost.cast("decimal(18,2)"))
    )
    assert bag(result_df) == bag(
        [(*pair, *path, edge_costs.get(pair)) for pair, path in shortest.items()]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_match_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "aAb $é😀"
    known = {"".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(60)}

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    def normalize(name: str) -> str:
        return name.strip(" ").replace("a", "A")

    names = {add_typos(name) for name in sorted(known) for _ in range(6)}
    closest = {
        name: min(
            (edit_distance(normalize(name), normalize(other)), other) for other in known
        )
        for name in names
    }
    result_df = fuzzy_match_names(
        make_df(spark, zip(names), "name"),
        make_df(spark, zip([*known, None]), "name"),
        max_edits,
    )
    assert bag(result_df) == bag(
        [
            (name, other, edits)
            for name, (edits, other) in closest.items()
            if edits <= max_edits
        ]
    )


def test_group_stats_are_exact(spark):
    rng = random.Random(2)
    samples = {
        "one": [0],
        "far apart": [1, 10**12],
        "repeats": [5, 5, 5, 9],
        "one band": [10**9 + rng.randrange(1000) for _ in range(500)],
        "spread": [int(rng.lognormvariate(10, 3)) for _ in range(1001)],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in samples.items() for value in values],
        "key",
        "value",
    )
    actual = {
        row.pop("key"): row
        for row in collect_dicts(compute_group_stats(df, ["key"], "value", above=5))
    }
    for key, values in samples.items():
        assert actual[key] == {
            "count": len(values),
            "mean": approx(statistics.mean(values)),
            "max": max(values),
            "count_above": sum(value > 5 for value in values),
            "median": statistics.median(values),
        }


def test_vendors_are_merged_only_by_code_name_and_site(spark):
    # Companies, addresses and typos are synthetic. Load IDs with the same first letter share a vendor.
    shippers = {
        "a1": ("V1", "Brenn Céramique, Inc.", "1 Main St", "01000"),
        "a2": ("V1", "Brenn Céramique, Inc.", "1 Main St", "01000"),
        "a3": (" v1", "Brenn Tiles", None, None),
        "a4": ("V7", "BRENN\N{NO-BREAK SPACE}CERAMIQUE", "9 Far Rd", "99999"),
        "a5": (None, "Bernn Ceramique", "1 MAIN ST.", "1000-1234"),
        "a6": (None, "Bren Ceramique (rear gate)", "1 Main St", "01000"),
        "z1": (None, "Bran Ceramique", "2 Main St", "01000"),
        "b1": ("V2", "Next Door LLC", "1 Main St", "01000"),
        "c1": ("TBD", "Kelo Paper", None, None),
        "c2": (None, "kelo paper co", None, None),
        "d1": ("TBD", "Other Paper", None, None),
        "e1": ("V3", "Unknown", None, None),
        "f1": ("V4", "Unknown", None, None),
        "g1": ("V5", "ABC Supply", "5 Side St", "02000"),
        "h1": ("V6", "ABD Supply", "5 Side St", "02000"),
        "i1": ("MISC", "Zed Steel", None, None),
        "i2": ("MISC", "Zed Steel", None, None),
        "i3": ("V9", "Zed Steel", None, None),
        "j1": ("MISC", "Orrin Glass", None, None),
        "?1": (None, "N/A", "1 Main St", "01000"),
    }
    columns = ("location_code", "site_name", "address_1", "postal_code")
    addresses = [
        address(load_id, "shipper", **dict(zip(columns, values)))
        for load_id, values in shippers.items()
    ]
    addresses += [
        addresses[0],
        address("b1", "shipper"),
        address("outbound", "shipper", location_code="V1"),
    ]
    references = [
        make_reference(load_id, "BOL", "IB1") for load_id in [*shippers, "?2"]
    ]
    references.append(make_reference("outbound", "BOL", "LH1"))
    tables = make_tables(spark, load_addresses=addresses, load_references=references)

    actual = {
        row["master_bol_id"]: row
        for row in collect_dicts(vendor_resolution(spark, tables))
    }
    ground_truth = {load_id: load_id[0] for load_id in [*shippers, "?2"]}
    assert groups(
        {load_id: row["vendor_code"] for load_id, row in actual.items()}
    ) == groups(ground_truth)
    assert list(actual["a5"].values())[3:] == ["V1", "Brenn Céramique, Inc.", 6, 3, 5]
    assert actual["c1"]["vendor_code"].startswith("X")
    assert actual["?2"]["vendor_code"] is None
    assert actual["i1"]["vendor_code"] == "V9"


def generate_shippers(num_vendors: int):
    """Yield shipper records for synthetic vendors, four per address, with typos and missing or catch-all codes."""
    rng = random.Random(11)
    syllables = ["".join(pair) for pair in product("bdfgklmnprstvz", "aeiou")]
    for vendor_id in range(num_vendors):
        if vendor_id % 20 == 1:
            name = f"X{name[1:]}"
        else:
            name = f"{''.join(rng.choices(syllables, k=4)).title()} {rng.choice(['Supply', 'Paper', 'Steel'])}"
        for _ in range(rng.randint(2, 12)):
            pos = rng.randrange(len(name) - 1)
            typos = [
                name[:pos] + name[pos + 1 :],
                name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
            ]
            site_name = rng.choice([name] * 6 + [name.upper(), f"{name}, Inc.", *typos])
            code = rng.choice([f"V{vendor_id}"] * 8 + [None, "MISC"])
            street = rng.choice(
                [f"{vendor_id // 4} Main St"] * 4 + [f"{vendor_id} Far Rd"]
            )
            yield vendor_id, {
                "location_code": code,
                "site_name": site_name,
                "address_1": street,
                "postal_code": "01000",
            }


def test_vendor_resolution_precision_and_recall_at_scale(spark):
    shippers = list(generate_shippers(3000))
    tables = make_tables(
        spark,
        load_addresses=[
            address(str(i), "shipper", **fields)
            for i, (_, fields) in enumerate(shippers)
        ],
        load_references=[
            make_reference(str(i), "BOL", "IB1") for i in range(len(shippers))
        ],
    )
    resolved = collect_dicts(vendor_resolution(spark, tables))
    labels = [
        (shippers[int(row["master_bol_id"])][0], row["vendor_code"]) for row in resolved
    ]
    true_pairs, predicted_pairs, true_positives = (
        sum(math.comb(size, 2) for size in Counter(keys).values())
        for keys in (*zip(*labels), labels)
    )
    assert (
        true_positives / predicted_pairs > 0.99 and true_positives / true_pairs > 0.98
    )


def test_multi_vendor_load_is_split_between_vendors(spark):
    # Company names are synthetic.
    pickups = {
        "1": ["Kelo Paper", "KELO PAPER INC", "Zed Steel"],
        "2": ["Kelo Paper", None],
        "3": [None],
    }
    totals = {"1": ("600", "300"), "2": (None, "50"), "3": ("10", "7")}
    tables = make_tables(
        spark,
        loads=[
            load(load_id, shipments=[{"actual_weight": weight}])
            for load_id, (weight, _) in totals.items()
        ],
        price_charges=[
            {"master_bol_id": load_id, "total_amount": amount}
            for load_id, (_, amount) in totals.items()
        ],
        load_addresses=[
            address(load_id, "shipper", site_name=name)
            for load_id in totals
            for name in pickups[load_id]
        ],
        load_references=[make_reference(load_id, "BOL", "IB1") for load_id in totals],
    )
    columns = (
        "vendor_name",
        "load_count",
        "total_weight",
        "total_spend",
        "cost_per_pound",
    )
    assert bag(vendor_lanes(spark, tables), *columns) == bag(
        [
            ("Kelo Paper", 2, 300, 200, 0.5),
            ("Zed Steel", 1, 300, 150, 0.5),
            (None, 1, 10, 7, 0.7),
        ]
    )


@pytest.mark.parametrize("data", ["small_dir", "hostile_dir"])
def test_vendor_lanes_aggregate_load_facts_per_vendor(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "resolved_vendors", vendor_resolution(spark, data_dir).toArrow()
        )
        expected = connection.sql(
            render_equivalent_sql("lanes_of_resolved_vendors")
        ).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(vendor_lanes(spark, data_dir), expected)
