"""Test that split CSV reads match a sequential parse for arbitrary content and split boundaries."""

import csv
import gzip
import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id, substring_index, url_decode
from pyspark.sql.types import StructType

from laneledger.functions.text import regex_full_match
from laneledger.loading.status_files import (
    load_spreadsheet_exports,
    read_quarantined_rows,
)
from laneledger.sources import csv_records
from laneledger.sources.csv_files import (
    read_extract,
    read_lane_files,
    split_lane_lines,
    write_extract,
    write_records,
)
from laneledger.sources.csv_splits import (
    take_first_lines,
    assemble_records,
    summarize_split,
)
from laneledger.sources.schemas import STATUS_EVENTS
from laneledger.sources.store import Store
from tests.builders import bag
from tests.compare import assert_same_rows
from tests.test_lane_map import LINES, make_lane_file_tables
from tests.test_plans import get_executed_plan

THREE_STRING_SCHEMA = (
    StructType().add("a", "string").add("b", "string").add("c", "string")
)


def split_size_conf(size_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def parse_records_sequentially(text: str):
    """Yield ``(record, broken)`` pairs in a single pass.

    A line that does not start a complete record is yielded on its own and flagged as broken.
    """
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)'
    record_pattern = re.compile(rf"(?:{field_pattern},)*{field_pattern}\r?\n")
    offset = 0
    while offset < len(text):
        match = record_pattern.match(text, offset)
        end = match.end() if match else text.index("\n", offset) + 1
        yield text[offset : end - 1].encode(), not match
        offset = end


LINE_STRATEGY = st.text('"",,a\r', max_size=5)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.lists(LINE_STRATEGY, min_size=1, max_size=3), min_size=1, max_size=3
        ),
        min_size=1,
        max_size=6,
    )
)
def test_record_assembly_matches_sequential_parse_for_any_splits_and_batches(
    raw_splits,
):
    splits = [[pa.array(batch, pa.binary()) for batch in split] for split in raw_splits]
    summaries = [
        {"file": 0, "split": index, **summarize_split(split)}
        for index, split in enumerate(splits)
    ]
    actual = []
    for split, boundary in zip(
        splits, csv_records.resolve_split_boundaries(pa.Table.from_pylist(summaries))
    ):
        if boundary["skipped"]:
            actual[-1] = (
                actual[-1][0] + take_first_lines(split, boundary["skipped"]),
                False,
            )
        for records in assemble_records(
            split, int(boundary["skipped"]), boundary["ends_open"]
        ):
            actual += zip(records["record"].to_pylist(), records["broken"].tolist())
    assert actual == list(
        parse_records_sequentially(
            "".join(
                f"{line}\n" for split in raw_splits for line in itertools.chain(*split)
            )
        )
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips_across_splits(
    spark, spark_settings, tmp_path, line_end
):
    rng = random.Random(line_end)
    fragments = [
        *'",\n\r \\#é\x00\uffff\ufeff',
        '""',
        "\r\n",
        "\n1,2,3\n",
        '\n"x","y","z"\n',
        "\na,b,c\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1200)]
    texts[100], texts[200], texts[700] = None, "1,2,3\n" * 1001, '"' * 3000
    df = spark.createDataFrame(
        pa.table({"a": texts[:600], "b": list(map(str, range(600))), "c": texts[600:]})
    )
    write_extract(df.repartition(2), tmp_path / "out", line_end)
    with spark_settings(split_size_conf(1500)):
        assert_same_rows(
            read_extract(
                spark, tmp_path / "out", THREE_STRING_SCHEMA, keep_empty_text=True
            ),
            df,
        )


def test_reads_externally_written_gzip_file_in_batches(spark, spark_settings, tmp_path):
    rows = [(str(index), "line\n" * (index % 12) + '"', "x,y") for index in range(100)]
    with gzip.open(tmp_path / "rows.csv.gz", "wt", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            [("A", "B", "C", "wrapped\nheading"), *rows]
        )
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert bag(read_extract(spark, tmp_path, THREE_STRING_SCHEMA)) == bag(rows)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_every_written_file_has_one_header(spark, tmp_path, count):
    write_extract(spark.range(9, numPartitions=3).limit(count), tmp_path / "out")
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().split() == ["id", *map(str, range(count))]


def test_reads_padded_and_short_lines_without_shuffle_or_python_udfs(
    spark, spark_settings, tmp_path
):
    (tmp_path / "padded.csv").write_bytes(
        b"a,b,c,,\r\n" + b'1,"2",3,,,,\r\n4\r\n,,,,\r\n' * 500
    )
    with spark_settings(split_size_conf(2000)):
        df = read_extract(spark, tmp_path, THREE_STRING_SCHEMA, keep_broken_lines=True)
        assert bag(df) == bag([("1", "2", "3", None), ("4", None, None, None)] * 500)
        assert not re.search("Exchange|Arrow|Python", get_executed_plan(df))
    assert df.count() == 1000


def test_multiline_read_fails_if_splits_change_after_scan(
    spark, spark_settings, tmp_path
):
    (tmp_path / "wrapped.csv").write_bytes(b"a,b,c\n" + b'1,"2\n",3\n' * 500)
    with spark_settings(split_size_conf(2000)):
        df = read_extract(spark, tmp_path, THREE_STRING_SCHEMA)
    with pytest.raises(PySparkException, match="wrapped.csv is no longer split"):
        df.count()


def test_complete_record_pattern_agrees_with_sequential_parse(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('",a\r', repeat=length)
    ]
    lines.append('"' + 'x""' * 50_000 + '",' + "y," * 50_000)
    is_complete = regex_full_match("line", csv_records.COMPLETE_RECORD_PATTERN)
    actual = (
        spark.createDataFrame(pa.table({"line": lines}))
        .where(is_complete)
        .toArrow()["line"]
        .to_pylist()
    )
    assert set(actual) == {
        line for line in lines if not next(parse_records_sequentially(f"{line}\n"))[1]
    }


def test_only_irregular_files_fall_back_to_record_assembly(
    spark, spark_settings, tmp_path, monkeypatch
):
    regular = {
        "largest.csv": "a,b,c\n" + '1,"2,",3\n' * 1500,
        "a [1] 5%.csv": 'a,b,c\n\n 12" ,\n',
        "b.csv": "a,b,c\n",
    }
    irregular = {
        "wrapped é [2] 5%.csv": "a,b,c\n" + '1,"2\na,b,c\n",3\n' * 300,
        "unclosed.csv": 'a,b,c\n1,"2,3\n4,5,6\n',
        "header twice.csv": "a,b,c\n" + "1,2,3\n" * 500 + "a,b,c\n",
        "header second.csv": "1,2,3\na,b,c\n",
        "other header.csv": "A,B,C,,\n1,2,3\n",
    }
    for name, text in (regular | irregular | {"empty.csv": ""}).items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, record.decode(), broken, index == 0)
        for name, text in (regular | irregular).items()
        for index, (record, broken) in enumerate(parse_records_sequentially(text))
    ]
    captured_dfs = []
    join_records = csv_records._joined_records
    monkeypatch.setattr(
        csv_records,
        "_joined_records",
        lambda df: captured_dfs.append(df) or join_records(df),
    )
    file_name = url_decode(substring_index("file", "/", -1))
    with spark_settings(split_size_conf(2000)):
        assert bag(
            csv_records.read_records(spark, tmp_path).withColumn("file", file_name)
        ) == bag(expected)
        (tmp_path / "largest.csv").unlink()
        assert set(bag(captured_dfs[0].select(file_name))) == {
            (name,) for name in irregular
        }


def test_spreadsheet_export_loads_all_records_intact_in_two_passes(
    spark, spark_settings, tmp_path, monkeypatch
):
    monkeypatch.delattr(csv_records, "_long_heads")
    # The notes and the unclosed quote are synthetic test data.
    records = [
        '1,7,AF,,,2025-03-04,"late\n2,7,AF,,,2025-03-04,,,\n""ok""",NS,01:15.1,,seen,',
        "3,7,AF,,,2025-03-04",
        ",,,,,,,,,,,",
        '4,7,AF,,,2025-03-04,"never closed,NS,',
        "5,7,,,,2025-03-04,,,,,,,,far note",
    ]
    header = ",".join([*STATUS_EVENTS.names, "", "seen", ""]).upper()
    (tmp_path / "export.csv").write_bytes(
        "\r\n".join([header, *records * 20]).encode("utf-8-sig")
    )
    store = Store(spark)
    with spark_settings(split_size_conf(250)):
        loaded_df = load_spreadsheet_exports(store, tmp_path)
    expected = [
        ("1", 'late\n2,7,AF,,,2025-03-04,,,\n"ok"', None, "accepted"),
        ("3", None, None, "accepted"),
        ("4", '"never closed', None, "broken_line"),
        ("5", None, None, "no_code"),
    ]
    assert bag(
        loaded_df, "event_id", "status_reason", "last_updated", "outcome"
    ) == bag(expected * 20)
    assert bag(read_quarantined_rows(store), "broken_line") == bag(
        [(records[3],), (None,)] * 20
    )


def test_large_lane_file_is_read_in_multiple_partitions(
    spark, spark_settings, tmp_path
):
    lines = LINES * 100
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "only_header.csv").write_bytes(LINES[0].encode())
    with spark_settings(split_size_conf(2000)):
        df = read_lane_files(spark, tmp_path)
        assert_same_rows(
            df, split_lane_lines(make_lane_file_tables(spark, lines).lane_file_lines)
        )
        assert len(bag(df.select(spark_partition_id()))) > 10
        assert "Exchange" not in get_executed_plan(df)


@pytest.mark.parametrize("count", [0, 1000])
def test_writes_multiple_partitions_to_one_file_with_one_header(spark, tmp_path, count):
    records_df = spark.range(count, numPartitions=5).selectExpr("id || ',x'")
    write_records(records_df, "a,b", tmp_path / "out", line_end="\r\n", one_file=True)
    (part_file,) = (tmp_path / "out").glob("part-*")
    header, *lines, trailing_text = part_file.read_bytes().decode().split("\r\n")
    assert (header, sorted(lines), trailing_text) == (
        "a,b",
        sorted(f"{index},x" for index in range(count)),
        "",
    )
