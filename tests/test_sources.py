"""Test reading source tables and CSV extracts."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from laneledger.plans.shipments.queries import consignee_regions, late_reasons
from laneledger.session import get_shared_dir
from laneledger.sources.csv_files import (
    read_bill_delivery,
    read_state_regions,
    write_extract,
)
from laneledger.sources.key_filter import KeyBloomFilter
from laneledger.sources.schemas import STATE_REGIONS, SchemaError
from laneledger.sources.tables import (
    Tables,
    compute_input_fingerprint,
    get_staging_store,
)
from tests.builders import (
    add_input_file,
    address,
    bag,
    bill,
    make_event,
    make_tables,
    write_tables,
)
from tests.compare import assert_same_rows


def test_reads_tables_from_catalog(spark):
    events_df = make_tables(
        spark, status_events=[make_event("1", "AF", None)]
    ).status_events
    events_df.write.saveAsTable("default.status_events")
    events_df.union(events_df.replace("AF", "X1")).write.saveAsTable(
        "default.`2025_messages`"
    )
    assert late_reasons(spark, Tables.in_catalog(spark, "default")).count() == 1
    remapped_tables = Tables.in_catalog(
        spark, "default", {"status_events": "default.`2025_messages`"}
    )
    assert late_reasons(spark, remapped_tables).count() == 2


def test_conforms_column_order_case_and_types_to_schema(spark):
    df = make_tables(
        spark, state_regions=[{"state_code": "AA", "reg_seq": 3}]
    ).state_regions
    raw_df = df.selectExpr(
        *(f"string({name}) AS {name.upper()}" for name in reversed(df.columns)),
        "1 extra",
    )
    conformed_df = make_tables(spark).replace(state_regions=raw_df).state_regions
    assert conformed_df.schema == STATE_REGIONS
    assert bag(conformed_df) == bag(df)


def test_staged_table_overrides_source_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, freight_bills=[bill("old", 1)])
    fingerprints = [
        compute_input_fingerprint(spark, input_dir, ["freight_bills"]) for _ in range(2)
    ]
    add_input_file(tmp_path, "freight_bills", [bill("more", 1)])
    fingerprints.append(compute_input_fingerprint(spark, input_dir, ["freight_bills"]))
    new_bills_df = make_tables(spark, freight_bills=[bill("new", 1)]).freight_bills
    for _ in range(2):
        get_staging_store(spark, input_dir, "freight_bills").table("part").replace(
            new_bills_df
        )
        fingerprints.append(
            compute_input_fingerprint(spark, input_dir, ["freight_bills"])
        )
    assert bag(Tables.in_folder(spark, input_dir).freight_bills, "bol") == bag(
        [("new",)]
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_bills_round_trip_through_csv(spark, hostile_dir, tmp_path):
    bills_df = Tables.in_folder(spark, hostile_dir).freight_bills
    write_extract(bills_df.repartition(3), tmp_path / "delivery")
    assert_same_rows(read_bill_delivery(spark, tmp_path / "delivery"), bills_df)


@pytest.mark.parametrize(
    "text",
    [
        'STATE,ORIGIN_ST,REGION,DIVISION,RP_REGION,RP_DIV,reg_seq,div_seq\r\nAland,AA,North,N,"N, far",,1,2\r\n',
        "\ufeffstate_code,state_name,region_name,division,rp_region,rp_div,reg_seq,div_seq,note\n"
        'AA,,North,,"N, far",,,,x',
    ],
)
def test_reads_region_lookup_from_csv(spark, tmp_path, text):
    path = tmp_path / "regions.csv"
    path.write_bytes(text.encode())
    tables = make_tables(
        spark, load_addresses=[address("1", "consignee", state_province="AA")]
    )
    result_df = consignee_regions(spark, tables, regions_csv=path)
    assert bag(result_df) == bag([("1", "AA", "North", "N, far", "No Division")])


def test_rejects_csv_with_missing_columns(spark, tmp_path):
    path = tmp_path / "regions.csv"
    path.write_text("state_code,state_name,region_name,division,reg_seq,div_seq\n")
    with pytest.raises(SchemaError, match="rp_region, rp_div"):
        read_state_regions(spark, path)


@pytest.mark.parametrize("most_blocks, most_others", [(10_000, 400), (100, 150_000)])
def test_bloom_filter_keeps_all_keys_with_bounded_size_and_false_positives(
    spark, most_blocks, most_others
):
    df = spark.range(200_000).selectExpr(
        "nullif(string(id), '0') AS key", "id % 10 = 0 AS is_listed"
    )
    bloom_filter = KeyBloomFilter(df.where("is_listed").select("key"), most_blocks)
    match_counts = bag(bloom_filter(df), "is_listed")
    assert match_counts[True,] == 20_000 and match_counts[False,] < most_others
    assert bloom_filter.blocks.count() <= most_blocks


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert checkpoint_dirs == [shared_dir]
    assert Path(shared_dir.removeprefix("file:")).is_dir()
