"""Allowing and blocking URLs by host and path rules, with Bloom filter cascades in place of a join.

A rule's key is its host followed by its path. A URL has one candidate key for each form that rules take (so
many host labels, so many path characters), and the candidates of all pages are the cascade's universe. The
pages are therefore read twice, and not shuffled. Only built-in functions are used.

A list that is too long for one cascade is taken in parts. All parts but the last see nothing of a page but its URL,
and keep only the URLs that one of their rules fits.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    from_json,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from laneledger.llm.bloom import build_cascade
from laneledger.llm.frames import unpack_row, pack_row
from laneledger.operators.joins import is_broadcastable, look_up
from laneledger.session import checkpoint, materialize
from laneledger.sources.key_filter import KeyBloomFilter

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
URL_PART_COLUMNS = ["host", "path"]

# What DNS and browsers permit. These bound the forms that rules can take.
MOST_LABELS, LONGEST_PATH = 127, 2083


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _aggregate_rule_keys(rules: DataFrame) -> DataFrame:
    """Each different ``key`` with its form, and whether any of its rules ``blocks``."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    labels = size(split(host, "[.]"))
    well_formed = (
        ~host.rlike("[/?#]")
        & path.rlike(r"\A(/|\z)")
        & (labels <= MOST_LABELS)
        & (length(path) <= LONGEST_PATH)
    )
    refusal = raise_error(
        format_string("Not a URL rule: %s %s %s", "verdict", host, path)
    )
    key = when(
        well_formed & col("verdict").isin(ALLOW, BLOCK), concat(host, path)
    ).otherwise(refusal)
    return (
        rules.where((host != "") & isnotnull("verdict"))
        .groupBy(
            key.alias("key"), labels.alias("labels"), length(path).alias("path_length")
        )
        .agg(F.max(col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_keys(listed: DataFrame) -> Column:
    """The keys that a listed rule would have if it fitted the row's ``host`` and ``path``."""
    forms = listed.agg(to_json(collect_set(array("labels", "path_length")))).first()[0]
    return transform(
        from_json(lit(forms), "array<array<int>>"),
        lambda form: concat(
            call_function("substring_index", col("host"), lit("."), -form[0]),
            left("path", form[1]),
        ),
    )


def _longest_matching_rule(
    urls: DataFrame, url_count: int, listed: DataFrame
) -> Column:
    """The ``length`` and ``key`` of the longest listed rule that fits a row, and whether it ``blocks``."""
    candidates = _candidate_keys(listed)
    key_count, form_count = listed.agg(
        count("*"), count_distinct("labels", "path_length")
    ).first()
    keys = listed.select("key")
    universe = urls.select(explode(candidates).alias("key"))
    is_listed = build_cascade(keys, universe, url_count * form_count)
    is_blocking = build_cascade(listed.where("blocks").select("key"), keys, key_count)

    def fit(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            is_blocking.contains(key).alias("blocks"),
            key.alias("key"),
        )

    return array_max(transform(F.filter(candidates, is_listed.contains), fit))


def _with_earlier_matches(
    urls: DataFrame, url_count: int, parts: list[DataFrame]
) -> DataFrame:
    """Add the ``best`` fit among these parts of the list. Hardly any page without one is shuffled."""
    unfitted = {"best": lit(None)}
    if not parts:
        return urls.withColumns(unfitted)

    def fitted(part: DataFrame) -> DataFrame:
        if_any = explode(
            array_compact(array(_longest_matching_rule(urls, url_count, part)))
        )
        return materialize(urls.select(*URL_PART_COLUMNS, if_any.alias("best")))

    fits = materialize(
        reduce(DataFrame.union, map(fitted, parts))
        .groupBy(URL_PART_COLUMNS)
        .agg(F.max("best").alias("best"))
    )
    if is_broadcastable(fits):
        return look_up(urls, fits, URL_PART_COLUMNS)
    may_fit = KeyBloomFilter(fits.select(URL_PART_COLUMNS))
    return (
        may_fit(urls)
        .join(fits, URL_PART_COLUMNS, "left")
        .unionByName(may_fit.others(urls).withColumns(unfitted))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = ALLOW,
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule`` and ``verdict`` under ``rules`` (host, path, verdict).

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. A rule fits its host and all subdomains if the path starts with its
    own. The longest rule wins, and of equally long or repeated ones, one that blocks. Where none fits, ``rule``
    is null and the verdict is ``unlisted``. Every row is judged, and ``pages`` must give the same rows each time.

    Rules without host or verdict are ignored, a null path is empty, and malformed rules are refused. A list of
    over ``rules_per_pass`` takes several passes over the URLs, which bounds the filters that tasks are sent.

    A URL may be of any length, an empty table stays empty, and an added column replaces the caller's of its name.
    """
    listed = checkpoint(_aggregate_rule_keys(rules))
    passes = max(math.ceil(listed.count() / rules_per_pass), 1)
    url_count = pages.count()
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        pack_row(), _lower_ascii(host).alias("host"), path.alias("path")
    )
    *earlier, last = (
        listed.where(pmod(F.hash("key"), lit(passes)) == number)
        for number in range(passes)
    )
    best = greatest("best", _longest_matching_rule(urls, url_count, last))
    urls = _with_earlier_matches(urls, url_count, earlier).withColumn("best", best)
    verdict = (
        when(col("best.blocks"), BLOCK)
        .when(~col("best.blocks"), ALLOW)
        .otherwise(unlisted)
    )
    return unpack_row(
        urls, "host", "path", col("best.key").alias("rule"), verdict.alias("verdict")
    )
