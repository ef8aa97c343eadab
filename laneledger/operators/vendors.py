"""Entity resolution for inbound load vendors, which can have several spellings, codes and sites.

Two shipper addresses resolve to the same vendor if these match rules link them, directly or transitively:

* the same name, ignoring case, accents, punctuation, whitespace, parenthesized notes and legal suffixes;
* the same location code, with the same site or with names that share a prefix or differ by one typo;
* the same street address and zip, with names that differ by one typo, unless they have conflicting codes.

A street address alone is not a match, since companies share buildings. Placeholders like ``TBD`` are ignored, as
are generic codes, where no single name prefix accounts for a majority of the loads.
"""

import string
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lpad,
    max_by,
    md5,
    overlay,
    regexp_replace,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from laneledger.functions.columns import ColumnOrName, alias_columns
from laneledger.functions.numbers import coalesce_zero, ratio
from laneledger.functions.text import substring_before_dash
from laneledger.operators.addresses import is_endpoint
from laneledger.operators.graph import group_by_shared_tags
from laneledger.operators.grouping import max_row_per_key
from laneledger.operators.joins import left_join_all, skew_join_aggregate
from laneledger.session import checkpoint
from laneledger.sources.schemas import LOAD_ID

SHIPPER_COLUMNS = ("location_code", "site_name", "address_1", "zip")

# Suffixes that do not identify a company, and placeholders entered for unknown values.
LEGAL_SUFFIXES = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LP",
    "LTD",
)
PLACEHOLDER_VALUES = (
    "",
    "0",
    "NA",
    "NONE",
    "NULL",
    "TBD",
    "UNKNOWN",
    "VARIOUS",
    "VENDOR",
)

# Number of leading characters used to match names by prefix.
STEM_LENGTH = 4

# Maps lowercase and accented Latin letters to uppercase ASCII.
_ASCII_UPPER_MAP = {
    letter: base.upper()
    for letter in map(chr, range(ord("a"), 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_letters
}
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def _to_ascii_upper(text: ColumnOrName) -> Column:
    return translate(
        text, "".join(_ASCII_UPPER_MAP), "".join(_ASCII_UPPER_MAP.values())
    )


def text_key(text: ColumnOrName) -> Column:
    """Normalize text to unaccented uppercase letters and digits; return null for empty or placeholder values."""
    key = regexp_replace(_to_ascii_upper(text), _NON_ALPHANUMERIC_PATTERN, "")
    return when(~key.isin(*PLACEHOLDER_VALUES), key)


def name_key(name: ColumnOrName) -> Column:
    """Return the ``text_key`` of a company name without notes like ``(rear gate)`` or legal suffixes."""
    suffix_regex = rf"(?:{_NON_ALPHANUMERIC_PATTERN}(?:{'|'.join(LEGAL_SUFFIXES)}))+(?:{_NON_ALPHANUMERIC_PATTERN})?\z"
    without_notes = regexp_replace(_to_ascii_upper(name), r"\([^()]*\)", " ")
    return text_key(regexp_replace(without_notes, suffix_regex, ""))


def _distinct_shippers(load_shippers: DataFrame) -> DataFrame:
    """Return each distinct ``shipper`` with its load count and match keys. Generic codes get a null ``code_key``."""
    zip_5 = lpad(trim(substring_before_dash("zip")), 5, "0")
    keys = {
        "code_key": text_key("location_code"),
        "name_key": name_key("site_name"),
        "site_key": concat(text_key("address_1"), lit(" "), zip_5),
    }
    variants = (
        load_shippers.groupBy("shipper", *SHIPPER_COLUMNS)
        .agg(count("*").alias("loads"))
        .withColumns(keys)
    )
    variants = checkpoint(variants).withColumn(
        "stem", left("name_key", lit(STEM_LENGTH))
    )
    code_owners = (
        variants.dropna(subset=["code_key", "stem"])
        .groupBy("code_key", "stem")
        .agg(F.sum("loads").alias("loads"))
        .groupBy("code_key")
        .agg(
            *alias_columns(
                owner=max_by("stem", "loads"),
                is_generic=2 * F.max("loads") <= F.sum("loads"),
            )
        )
    )
    code = when(~col("is_generic").eqNullSafe(True), col("code_key"))
    stems = {
        "stem": coalesce("stem", "owner", lit("")),
        "owner": coalesce("owner", lit("")),
    }
    shippers = skew_join_aggregate(
        variants, code_owners, ["code_key"], "left"
    ).withColumns({"code_key": code, **stems})
    return shippers.dropna(how="all", subset=["code_key", "name_key"])


def _build_match_tags(shippers: DataFrame) -> DataFrame:
    """Build the hashed tags that link matching shippers.

    Two names differ by one typo if deleting at most one character from each makes them equal (symmetric delete).
    Each deletion variant gets a tag scoped to a code or an address, which avoids pairwise name comparisons.
    """
    code, name, site = map(col, ("code_key", "name_key", "site_key"))

    def build_tag(kind: str, *parts: ColumnOrName) -> Column:
        return md5(concat(lit(kind), *(concat(lit("/"), part) for part in parts)))

    def build_typo_tags(kind: str, scope: Column) -> Column:
        positions = sequence(lit(1), greatest(length(name) + 1, lit(1)))
        return transform(
            positions,
            lambda position: build_tag(
                kind, scope, overlay(name, lit(""), position, 1)
            ),
        )

    def explode_tags(tags: Column) -> DataFrame:
        return shippers.select(
            "shipper", code, explode(array_compact(tags)).alias("tag")
        )

    exact_tags = array(
        build_tag("name", name),
        build_tag("stem", code, "stem"),
        build_tag("site", code, site),
    )
    site_tags = explode_tags(build_typo_tags("slip at site", site))
    conflicts = (
        site_tags.groupBy("tag")
        .agg((F.min(code) != F.max(code)).alias("contested"))
        .where("contested")
    )
    valid_site_tags = skew_join_aggregate(site_tags, conflicts, ["tag"], "left_anti")
    return (
        explode_tags(concat(exact_tags, build_typo_tags("slip under code", code)))
        .unionByName(valid_site_tags)
        .drop("code_key")
    )


def _most_frequent_value(
    shippers: DataFrame, column: str, output_name: str, *priority_columns: str
) -> DataFrame:
    """Return each component's load-weighted mode of ``column`` (the lowest if tied) and distinct value count."""
    value_counts = shippers.groupBy("component", *priority_columns, column).agg(
        F.sum("loads").alias("loads")
    )
    top_value = F.min(struct(*priority_columns, -col("loads"), column))[column]
    return value_counts.groupBy("component").agg(
        top_value.alias(output_name), count("*").alias(f"{output_name}s")
    )


def _assign_canonical_names(shippers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the canonical code and name to ``vendors``, which has one row per connected component of shippers."""
    with_code = shippers.where(isnotnull("code_key"))
    code_usage = with_code.groupBy("code_key").agg(
        (F.min("component") != F.max("component")).alias("used_by_others")
    )
    code_owners = skew_join_aggregate(
        with_code.where(col("stem") == col("owner")), code_usage, ["code_key"]
    )
    codes = _most_frequent_value(
        code_owners, "location_code", "vendor_code", "used_by_others"
    )
    names = _most_frequent_value(
        shippers.where(isnotnull("name_key")), "site_name", "vendor_name"
    )
    code_from_name = format_string("X%016X", xxhash64(name_key("vendor_name")))
    return (
        left_join_all(vendors, codes, names, key="component")
        .withColumn("vendor_code", coalesce("vendor_code", code_from_name))
        .fillna({"vendor_codes": 0, "vendor_names": 0})
    )


def resolve_vendors(endpoints: DataFrame, inbound_loads: DataFrame) -> DataFrame:
    """Return one row per inbound load and pickup vendor, with the shipper's original code and name.

    ``vendor_code`` and ``vendor_name`` are the vendor's most frequent code and spelling by load count; codes shared
    with other vendors rank last. A vendor without a code gets a hash of its name, prefixed with ``X``. ``vendor_codes``
    and ``vendor_names`` count the merged variants so a buyer can review them. If a load has several addresses for one
    vendor, the most complete is kept. A load with no identifiable shipper gets one row with a null vendor.
    """
    origins = (
        endpoints.where(is_endpoint("origin"))
        .select(LOAD_ID, *SHIPPER_COLUMNS)
        .distinct()
    )
    shipper_id = md5(to_json(struct(*SHIPPER_COLUMNS)))
    load_shippers = checkpoint(
        left_join_all(inbound_loads.select(LOAD_ID), origins).withColumn(
            "shipper", shipper_id
        )
    )
    shippers = checkpoint(_distinct_shippers(load_shippers))
    components = group_by_shared_tags(
        checkpoint(_build_match_tags(shippers)), "shipper", "tag"
    )
    component_id = coalesce("component", "shipper")
    clustered = checkpoint(
        shippers.join(components, "shipper", "left").withColumn(
            "component", component_id
        )
    )

    resolved = skew_join_aggregate(
        load_shippers, clustered.select("shipper", "component"), ["shipper"], "left"
    ).drop("shipper")
    pickups = checkpoint(
        max_row_per_key(
            resolved,
            [LOAD_ID, "component"],
            first_by=[*map(isnotnull, SHIPPER_COLUMNS)],
        )
    )
    matched = pickups.where(isnotnull("component"))
    load_counts = matched.groupBy("component").agg(count("*").alias("vendor_loads"))
    unmatched = pickups.where(isnull("component")).join(
        matched.select(LOAD_ID).distinct(), LOAD_ID, "left_anti"
    )
    return (
        skew_join_aggregate(
            matched, _assign_canonical_names(clustered, load_counts), ["component"]
        )
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            LOAD_ID,
            "location_code",
            "site_name",
            "vendor_code",
            "vendor_name",
            "vendor_loads",
            "vendor_codes",
            "vendor_names",
        )
    )


def vendor_lanes(load_vendors: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate loads, weight, spend and late deliveries per vendor, receiving site and fiscal year.

    A load with several vendors counts once for each, but its weight and spend are split equally among them, so
    total lane spend reconciles with total load spend. Loads without a vendor are grouped under a null vendor.
    """
    amount, weight = (
        col(name) / col("vendors") for name in ("total_invoice_amount", "total_weight")
    )
    is_late = col("actual_delivery") > col("delivery_appt")
    is_priced = (amount > 0) & (weight > 0)
    with_vendor_count = facts.join(
        load_vendors.groupBy(LOAD_ID).agg(count("*").alias("vendors")), LOAD_ID
    )
    return (
        skew_join_aggregate(
            load_vendors.select(LOAD_ID, "vendor_name", "vendor_code"),
            with_vendor_count,
            [LOAD_ID],
        )
        .groupBy("vendor_name", "dest_location_code", "fiscal_year", "vendor_code")
        .agg(
            *alias_columns(
                load_count=count("*"),
                spot_loads=count_if("is_spot"),
                measured_loads=count(is_late),
                late_loads=count_if(is_late),
                total_weight=coalesce_zero(F.sum(weight)),
                total_spend=coalesce_zero(F.sum(amount)),
                cost_per_pound=ratio(
                    F.sum(when(is_priced, amount)), F.sum(when(is_priced, weight))
                ),
            )
        )
    )
