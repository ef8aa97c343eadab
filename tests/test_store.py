"""Test stored table replacement, upserts and write atomicity."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, raise_error, when

from laneledger.sources.files import HadoopDirectory
from laneledger.sources.store import Store, StoredTable
from tests.builders import bag


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        schema = pa.schema({"key": pa.string(), "value": pa.int32()})
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(schema.names, pair)) for pair in pairs], schema
            )
        )

    return make_df


def inject_failure(df):
    return df.withColumn(
        "value", when(col("value") < 9, col("value")).otherwise(raise_error("lost"))
    )


def test_replace_preserves_column_order_and_earlier_snapshots(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    snapshot_df = table.replace(rows(("a", 1), (None, 2)), partition_by=["key"])
    table.replace(rows(), partition_by=["key"])
    assert bag(snapshot_df) == bag([("a", 1), (None, 2)])
    assert table.read().columns == ["key", "value"]
    assert table.read().isEmpty()


def test_unpublished_table_cannot_be_read(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "absent")
    assert (table.exists(), table.stamp(), table.superseded()) == (False, None, [])
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    for _ in range(2):
        table.upsert(
            rows(("a", 6), (None, 7), ("d", 8), ("d", 8)),
            ["key"],
            clear=rows(("a", 0), ("b", 0)),
        )
        assert bag(table.read()) == bag(
            [("a", 6), ("c", 4), (None, 7), ("d", 8), ("d", 8)]
        )


def test_upserts_are_compacted_into_full_snapshot(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, max_upserts=2)
    for i in range(5):
        table.upsert(rows(("latest", i), (str(i), i)), ["key"])
    assert bag(table.read()) == bag([("latest", 4), *((str(i), i) for i in range(5))])
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded()}
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        3,
        3,
        set(),
    )


def test_small_upserts_are_merged_without_rewriting_large_table(spark, tmp_path, rows):
    rng = random.Random(1)
    expected = {str(i): i for i in range(5000)}
    table = StoredTable(spark, tmp_path, max_upserts=3)
    base_files = set(table.replace(rows(*expected.items())).inputFiles())
    for i in range(8):
        updated_key, deleted_key = map(str, rng.sample(range(6), 2))
        table.upsert(rows((updated_key, -i)), ["key"], clear=rows((deleted_key, 0)))
        expected[updated_key] = -i
        expected.pop(deleted_key, None)
        assert bag(table.read()) == bag(list(expected.items()))
    active_files = set(table.read().inputFiles())
    assert base_files < active_files
    assert len({Path(file).parent for file in active_files}) <= 4
    with pytest.raises(ValueError, match="keyed by key"):
        table.upsert(rows(), ["value"])


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    reader_session = spark.newSession()
    table = store.table("by_key")

    def get_files_by_key() -> dict:
        return dict(list(bag(table.read().select("key", input_file_name()))))

    table.replace(
        rows(("it's/odd", 1), ("left", 2), ("gains", 3), (None, 4), ("emptied", 5)),
        partition_by=["key"],
    )
    store.share("by_key", "default")
    before = get_files_by_key()
    table.upsert(rows(("gains", 2), ("new", 6)), ["value"], clear=rows((None, 5)))
    table.compact()
    after = get_files_by_key()
    table.upsert(rows((None, 7), ("new", 8)), ["value"])
    table.compact()
    expected = bag(
        [
            ("it's/odd", 1),
            ("gains", 2),
            ("gains", 3),
            (None, 4),
            ("new", 6),
            (None, 7),
            ("new", 8),
        ]
    )
    assert bag(table.read()) == bag(reader_session.table("default.by_key")) == expected
    assert {key for key, _ in before.items() & after.items()} == {"it's/odd", None}
    assert (
        Path(get_files_by_key()["gains"]).parent == Path(after["gains"]).parent
        and get_files_by_key()["it's/odd"] == before["it's/odd"]
    )
    superseded_partitions = sorted(
        path.partition("/key=")[2] for path in table.superseded() if "/key=" in path
    )
    assert superseded_partitions == [
        "__HIVE_DEFAULT_PARTITION__",
        "emptied",
        "gains",
        "left",
        "new",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.replace(rows(("a", 1)), stamp="first")
    failing_df = inject_failure(rows(("a", 2), ("b", 9)).repartition(2))
    for write in (
        lambda: table.replace(failing_df, stamp="second"),
        lambda: table.upsert(failing_df, ["key"]),
    ):
        with pytest.raises(PySparkException):
            write()
        assert (bag(table.read()), table.stamp()) == (bag([("a", 1)]), "first")


def test_second_writer_fails_on_conflict(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_text("1.json", "é first")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert (directory.names(), directory.read_text("1.json")) == (["1.json"], "é first")


def test_store_builds_once_per_stamp_and_registers_tables(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    for value, stamp, expected in [
        (1, "monday", 1),
        (2, "monday", 1),
        (3, "tuesday", 3),
    ]:
        store.publish_once(
            "figures", lambda value=value: rows(("a", value)), stamp=stamp
        )
        assert bag(spark.table("figures")) == bag([("a", expected)])
    assert store.names() == ["figures"]


def test_shared_table_writes_are_visible_to_other_sessions(spark, tmp_path, rows):
    table = Store(spark, tmp_path).table("by_year")
    reader_session = spark.newSession()
    table.replace(rows(("first", 1)))
    Store(spark, tmp_path).share("by_year", "default")
    for records in ([("c", None)], [], [("a", 2024), ("b", None), (None, 1)]):
        stored_df = table.replace(rows(*records), partition_by=["value"])
        shared_df = reader_session.table("default.by_year")
        assert (shared_df.dtypes, bag(shared_df)) == (stored_df.dtypes, bag(records))
    table.upsert(rows(("d", 1), (None, 2)), ["key"])
    table.upsert(rows(("d", 3), ("d", 3)), ["key"], clear=rows(("a", 0)))
    assert bag(reader_session.table("default.by_year")) == bag(
        [("b", None), (None, 2), ("d", 3), ("d", 3)]
    )


def test_store_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert Store(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Store(spark).folder != Store(spark).folder
