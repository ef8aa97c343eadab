"""Tests for URL filtering rules and the underlying Bloom filter cascade."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from laneledger.llm import queries, url_filter
from laneledger.llm.bloom import build_cascade
from laneledger.llm.url_filter import apply_url_rules
from laneledger.operators import joins
from laneledger.session import materialize
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    sort_rows,
    read_parquet_tuples,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def pages(spark, urls):
    return table(spark, [(url,) for url in urls], url=pa.string())


def make_rules_df(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


def test_url_verdicts_match_brute_force(spark, small_dir):
    urls = read_parquet_tuples(small_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.evaluate_url_rules(url, queries.URL_RULES))
        for page_id, url in urls
    ]
    assert collect_sorted_tuples(queries.url_verdicts(spark, small_dir)) == sort_rows(
        expected
    )
    assert {row[-1] for row in expected} == {"allow", "block"}


def test_longest_matching_rule_for_host_or_parent_domain_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?b=/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=x://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net/es/a\nb", "É.net", "/es/a\nb", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        *((text, "", "", None, "allow") for text in [*EDGE_CASE_TEXTS, None]),
    ]
    pages_df = with_conflicting_columns(pages(spark, [row[0] for row in expected]))
    result = apply_url_rules(
        pages_df, make_rules_df(spark, queries.URL_RULES)
    ).toArrow()
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == sort_rows(expected)
    assert_input_columns_preserved(result, "host")


@pytest.mark.parametrize(
    "rules_per_pass, broadcast_limit", [(250, joins.BROADCAST_LIMIT_BYTES), (150, -1)]
)
def test_large_rule_set_matches_brute_force_without_materializing_pages(
    spark, monkeypatch, rules_per_pass, broadcast_limit
):
    rng = random.Random(5)
    materialized_columns = set()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(
        url_filter,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )

    def random_host():
        return ".".join(rng.choices("abcdefghijkl", k=rng.randint(2, 4)))

    def random_path():
        return "/x/yx/y"[: rng.randint(0, 7)]

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)]
    result_df = apply_url_rules(
        pages(spark, urls), make_rules_df(spark, rules), rules_per_pass=rules_per_pass
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        (url, *brute_force.evaluate_url_rules(url, rules)) for url in urls
    )
    assert materialized_columns == {"host", "path", "best"}


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(30_000).select(col("id").cast("string").alias("key"))
    is_member = col("key").cast("int") % 10 == 0
    cascade = build_cascade(universe_df.where(is_member), universe_df, 30_000)
    assert (
        universe_df.where(cascade.levels[0].passes(col("key")) & ~is_member).count()
        > 100
    )
    assert universe_df.where(cascade.contains(col("key")) != is_member).count() == 0
    assert (
        len(cascade.levels) > 2
        and sum(8 * len(level.words) for level in cascade.levels) < 2 * 3000
    )


def test_incomplete_conflicting_and_malformed_rules(spark):
    ignored_rules = [(None, "/", "block"), ("", "", "block"), ("b.org", "/", None)]
    rules = [("A.org", None, "allow"), ("a.org", "", "block"), *ignored_rules]
    result_df = apply_url_rules(
        pages(spark, ["x://a.org", "x://b.org/", None]),
        make_rules_df(spark, rules),
        unlisted="review",
    )
    assert dict(collect_sorted_tuples(result_df, "host", "verdict")) == {
        "a.org": "block",
        "b.org": "review",
        "": "review",
    }
    with pytest.raises(PySparkException, match="Not a URL rule: block a.org en"):
        apply_url_rules(
            pages(spark, []), make_rules_df(spark, [("a.org", "en", "block")])
        )


def test_empty_inputs(spark):
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages(spark, []), make_rules_df(spark, queries.URL_RULES))
        )
        == []
    )
    assert collect_sorted_tuples(
        apply_url_rules(pages(spark, ["x://a/"]), make_rules_df(spark, []))
    ) == [("x://a/", "a", "/", None, "allow")]
