from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from laneledger.functions import lists, numbers, rules, text, times
from laneledger.operators.activity import extract_plant_id
from laneledger.operators.calendar import is_in_first_weeks, period_number
from laneledger.operators.references import parse_direction
from tests.builders import at, collect_single_row, collect_dicts


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on the ``value`` column maps each input to its expected result."""

    def assert_evaluates_to(expression, expected: dict):
        df = spark.createDataFrame(pa.table({"value": list(expected)})).withColumn(
            "result", expression
        )
        assert {row["value"]: row["result"] for row in collect_dicts(df)} == expected

    return assert_evaluates_to


def test_parse_number(check):
    invalid = [
        None,
        "",
        "N/A",
        "1,250",
        "12 lb",
        "NaN",
        "Infinity",
        "1e3",
        ".5",
        "5.",
        "5d",
        "7\n",
        "\t7",
        "- 1",
    ]
    check(
        numbers.parse_number("value"),
        {"12": 12.0, " -7.5 ": -7.5, "+003": 3.0} | dict.fromkeys(invalid),
    )


def test_parse_integers(check):
    check(
        numbers.parse_number("value", "int"),
        {" +5 ": 5, "2.0": None, "2147483648": None},
    )
    rounded = {
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        "2147483647.5": None,
        "9" * 60: None,
    }
    check(numbers.parse_rounded_int("value"), rounded)


def test_to_signed_degrees(check):
    degrees = numbers.to_signed_degrees(lit("33615196"), "value", negative="S")
    check(degrees, {"N": 33.615196, "S": -33.615196, "s": 33.615196, None: 33.615196})


def test_ratios_never_divide_by_zero(check):
    check(numbers.ratio(lit(3), "value"), {2: 1.5, 0: None, None: None})
    check(numbers.ratio_or_zero(lit(3), "value"), {-2: -1.5, 0: 0.0})
    check(numbers.positive_ratio(lit(3.0), "value"), {2: 1.5, -2: None, 0: None})
    check(numbers.relative_change("value", lit(3)), {2: 0.5, -3: -2.0, 0: None})


def test_rounded_quotient_is_exact(spark):
    amounts = [
        Decimal(value)
        for value in (
            "0",
            "0.01",
            "-0.01",
            "1",
            "-2",
            "3",
            "200.0001",
            "99999999999.9999",
        )
    ]
    pairs = list(product(amounts, amounts))
    df = spark.createDataFrame(pairs, "a decimal(18,4), b decimal(18,4)")
    for row in collect_dicts(
        df.withColumn("quotient", numbers.rounded_quotient("a", "b", 2))
    ):
        with localcontext(prec=60):
            expected = (
                (row["a"] / row["b"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if row["b"]
                else None
            )
        assert row["quotient"] == expected, row


def test_total_preserves_precision_at_max_amount(spark):
    amounts = pa.array(
        [Decimal("99999999999999.9997"), Decimal("0.0002"), None], pa.decimal128(18, 4)
    )
    totals_df = spark.createDataFrame(pa.table({"amount": amounts})).agg(
        numbers.total("amount").alias("all"),
        numbers.total("amount", col("amount") < 0).alias("none"),
    )
    assert collect_single_row(totals_df) == {
        "all": Decimal("99999999999999.9999"),
        "none": 0,
    }


def test_format_dollars(check):
    amounts = {
        "1234.5": "$1235",
        "-6.5": "$-7",
        "-0.4": "$0",
        "12345678901234": "$12345678901234",
        None: None,
    }
    check(numbers.format_dollars(col("value").cast("decimal(28,8)")), amounts)


def test_read_time_parses_strictly_as_utc(check):
    valid = {
        "2025-03-09T02:30:00": at("2025-03-09T02:30:00"),
        "2025-03-04 23:59:59": at("2025-03-04T23:59:59"),
        "2024-02-29": at("2024-02-29"),
    }
    invalid = [
        "2025-02-29",
        "0000-00-00",
        "2025-3-4",
        "2025-03-04T24:00:00",
        "2025-03-04T07:30",
        "2025-03-04T07:30:00Z",
        " 2025-03-04",
        "2025-03-04\n",
        "today",
        "",
        None,
    ]
    check(times.read_time("value"), valid | dict.fromkeys(invalid))
    check(
        times.read_date("value"),
        {raw: timestamp.date() for raw, timestamp in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_to_utc_date(check):
    check(
        times.to_utc_date("value"),
        {
            at("2025-01-01"): date(2025, 1, 1),
            at("1969-12-31T23:59:59.9"): date(1969, 12, 31),
        },
    )


def test_transit_hours_truncates_to_seconds_and_rounds_half_away_from_zero(check):
    hours = times.transit_hours(
        times.utc_timestamp_literal("2025-01-01T00:00:00.9"), "value"
    )
    check(
        hours,
        {
            at("2025-01-01T00:03:00"): 0.1,
            at("2025-01-01T00:02:59.9"): 0.0,
            at("2024-12-31T23:57:00"): -0.1,
        },
    )


def test_text_matching_is_literal_and_case_folds_only_ascii(check):
    check(
        text.mentions("value", "a.k", "("),
        {"xA.Kx": True, "(": True, "abk": False, "a.\N{KELVIN SIGN}": False},
    )
    check(~text.mentions("value", "a"), {"b": True, None: None})
    check(
        text.starts_with_ignore_case("value", "qv1-"),
        {"QV1-2": True, "xQV1-": False, "x\nQV1-": False},
    )
    check(text.regex_full_match("value", "a|b"), {"a": True, "ab": False, "b\n": False})
    check(
        text.matches_wildcard("value", ["a%z", "_\\"]),
        {"a\nz": True, "az!": False, "_\\": True, "x\\": False},
    )


def test_is_truthy(check):
    check(
        text.is_truthy("value"),
        {" TRUE ": True, "y": True, "1": True, "Yellow Freight": False, None: False},
    )


def test_lane_name_requires_origin_and_destination(check):
    check(text.lane_name(lit("A"), "value"), {"B": "A-B", "": "A-", None: None})


def test_list_aggregates_skip_nulls(spark):
    df = spark.createDataFrame(
        pa.table({"values": [[1.0, None, 2.0], [None], [], None]})
    )
    actual = collect_dicts(
        df.select(
            lists.list_sum("values").alias("sum"),
            lists.list_mean("values").alias("mean"),
        )
    )
    assert actual == [{"sum": 3.0, "mean": 1.5}, *[{"sum": None, "mean": None}] * 3]


def test_rules(check):
    size_rules = {"large": col("value") > 10, "positive": col("value") > 0}
    check(
        rules.first_matching_label(size_rules, "other"),
        {20: "large", 5: "positive", -1: "other", None: "other"},
    )
    check(rules.all_matching_labels(size_rules), {20: ["large", "positive"], None: []})
    check(rules.to_indicator(~size_rules["large"]), {5: 1, 20: 0, None: 0})


def test_extract_plant_id(check):
    ids = {
        "QV11-Town": "QV11",
        "A-B-C": "A",
        "Depot": "Depot",
        "PRO601-Town": "601",
        "PRO601": "",
        "pro6-T": "pro6",
    }
    check(extract_plant_id("value"), ids | {None: None})


def test_parse_direction_returns_highest_priority_match(check):
    check(
        parse_direction("value"),
        {"STO-IB-LH": "LH", "STOIB": "IB", "STO1": "STO", "lh1": None},
    )


def test_fiscal_period_numbers_and_week_range(check):
    check(
        period_number("value"),
        {"FEB": 1, "DEC": 11, "JAN": 12, "Feb": None, None: None},
    )
    check(
        is_in_first_weeks("value"),
        {202500: False, 202501: True, 202513: True, 202514: False},
    )
