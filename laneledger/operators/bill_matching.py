"""Match freight bills to loads on shared reference numbers.

A *token* is a number in one of four fields. Most tokens occur on only a few loads and are joined to bills directly.
A blanket order number, however, can occur on a large share of all bills and loads. For these *common* tokens, bills
and loads are each grouped into equivalence classes by token set. Only the classes are joined, with member counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
)

from laneledger.functions.columns import ColumnOrName, alias_columns
from laneledger.functions.numbers import grand_total, coalesce_zero
from laneledger.operators.joins import skew_join_aggregate, prefilter_by_keys
from laneledger.session import checkpoint, materialize
from laneledger.sources.schemas import LOAD_ID

# The bill fields to match on, and the corresponding load reference type for all but the last.
MATCH_FIELDS = ("bol", "pro_number", "po_number", "invoice_number")
REFERENCE_TYPES = ("BOL", "PRO", "PO Number")

NUMBER_PATTERN = "[0-9]{6,}"
MAX_LOADS_PER_RARE_TOKEN = 32

TOKEN_KEY = ["field", "number"]


def _extract_numbers(text: ColumnOrName) -> Column:
    return explode(
        array_distinct(regexp_extract_all(text, lit(NUMBER_PATTERN), 0))
    ).alias("number")


def _extract_load_tokens(
    loads: DataFrame, references: DataFrame, charges: DataFrame, bill_tokens: DataFrame
) -> DataFrame:
    """Return each load's distinct tokens, filtering out nearly all those not in ``bill_tokens`` before the shuffle."""
    field_index = (
        array_position(lit(list(REFERENCE_TYPES)), col("reference_type")) - 1
    ).cast("int")
    relevant_references = references.where(col("reference_type").isin(*REFERENCE_TYPES))
    field_values = relevant_references.select(
        LOAD_ID, *alias_columns(field=field_index, text="reference_info")
    )
    field_values = field_values.union(
        charges.select(LOAD_ID, lit(len(REFERENCE_TYPES)), "invoice_number")
    )
    tokens = prefilter_by_keys(
        field_values.select(LOAD_ID, "field", _extract_numbers("text")),
        bill_tokens.select(*TOKEN_KEY),
    )
    return tokens.distinct().join(loads.select(LOAD_ID), LOAD_ID, "left_semi")


def _build_equivalence_classes(
    common_tokens: DataFrame, id_column: str, class_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ID-to-class mapping, and each class's tokens with its size (``members``) and lowest ID (``first``)."""
    token_set = sort_array(collect_set(struct(*TOKEN_KEY)))
    members = checkpoint(
        common_tokens.groupBy(id_column).agg(
            *alias_columns(clues=token_set, **{class_column: md5(to_json(token_set))})
        )
    )
    classes = members.groupBy(class_column, "clues").agg(
        *alias_columns(members=count("*"), first=F.min(id_column))
    )
    return members.select(id_column, class_column), classes.select(
        class_column, "members", "first", inline("clues")
    )


def _matched_fields_bitmask() -> Column:
    """Return an aggregate bitmask with one bit set for each field that has a matching token."""
    return bit_or(call_function("shiftleft", lit(1), col("field")))


def _select_best_matches(candidates: DataFrame, key: str) -> DataFrame:
    """Return each key's top score (``fields``) with the count (``members``) and lowest ID (``first``) of tied loads."""
    by_score = candidates.groupBy(key, "fields").agg(
        *alias_columns(members=F.sum("members"), first=F.min("first"))
    )
    return (
        by_score.groupBy(key)
        .agg(F.max(struct("fields", "members", "first")).alias("best"))
        .select(key, "best.*")
    )


def match_bills(
    bills: DataFrame,
    loads: DataFrame,
    references: DataFrame,
    charges: DataFrame,
    rare_loads: int = MAX_LOADS_PER_RARE_TOKEN,
) -> DataFrame:
    """Group bills by feed and ``MATCH_FIELDS``, and return each group's row count, spend and best load match.

    A bill and a load match on a field if they share a run of six or more digits in it. ``fields_agreeing`` is the
    highest number of matching fields and ``best_loads`` is how many loads reach it. The load ID is set only when the
    best match is unique. Tokens on more than ``rare_loads`` loads are common, which affects performance but not results.
    """
    bill_aggs = alias_columns(
        bill_rows=count("*"),
        spend=grand_total("settlement_total").cast("decimal(38,4)"),
    )
    # Materialize the nondeterministic IDs so that a task retry cannot change them.
    bill_id = monotonically_increasing_id()
    grouped_bills = materialize(
        bills.groupBy("feed", *MATCH_FIELDS).agg(*bill_aggs).withColumn("bill", bill_id)
    )
    field_values = grouped_bills.select(
        "bill", posexplode(array(*MATCH_FIELDS)).alias("field", "text")
    )
    bill_tokens = materialize(
        field_values.select("bill", "field", _extract_numbers("text"))
    )
    load_tokens = materialize(
        _extract_load_tokens(loads, references, charges, bill_tokens)
    )
    common_tokens = materialize(
        load_tokens.groupBy(*TOKEN_KEY)
        .count()
        .where(col("count") > rare_loads)
        .select(*TOKEN_KEY)
    )

    bill_classes, bill_class_tokens = _build_equivalence_classes(
        bill_tokens.join(common_tokens, TOKEN_KEY, "left_semi"), "bill", "bill_class"
    )
    load_classes, load_class_tokens = _build_equivalence_classes(
        load_tokens.join(common_tokens, TOKEN_KEY, "left_semi"), LOAD_ID, "load_class"
    )
    class_pairs = checkpoint(
        bill_class_tokens.select("bill_class", *TOKEN_KEY)
        .join(load_class_tokens, TOKEN_KEY)
        .groupBy("bill_class", "load_class", "members", "first")
        .agg(_matched_fields_bitmask().alias("by_common"))
    )
    best_by_class = _select_best_matches(
        class_pairs.withColumn("fields", bit_count("by_common")), "bill_class"
    )

    # A load that outscores its class through rare tokens is still counted in the class, but that lower score cannot win.
    common_mask = coalesce_zero("by_common")
    combined_mask = col("by_rare").bitwiseOR(common_mask)
    rare_matches = (
        bill_tokens.join(common_tokens, TOKEN_KEY, "left_anti")
        .join(load_tokens.join(common_tokens, TOKEN_KEY, "left_anti"), TOKEN_KEY)
        .groupBy("bill", LOAD_ID)
        .agg(_matched_fields_bitmask().alias("by_rare"))
        .join(bill_classes, "bill", "left")
        .join(load_classes, LOAD_ID, "left")
        # Give each load without a class a unique placeholder to avoid skew on the null join key.
        .withColumn("load_class", coalesce("load_class", concat(lit("load "), LOAD_ID)))
        .join(
            class_pairs.select("bill_class", "load_class", "by_common"),
            ["bill_class", "load_class"],
            "left",
        )
        .where(combined_mask != common_mask)
        .select(
            "bill",
            *alias_columns(
                fields=bit_count(combined_mask), members=lit(1), first=LOAD_ID
            ),
        )
    )
    class_matches = skew_join_aggregate(
        bill_classes, best_by_class, ["bill_class"]
    ).drop("bill_class")
    best_matches = checkpoint(
        _select_best_matches(class_matches.unionByName(rare_matches), "bill")
    )
    unique_matches = best_matches.where(col("members") == 1).select(
        "bill", col("first").alias(LOAD_ID)
    )
    return (
        grouped_bills.join(best_matches, "bill", "left")
        .join(
            unique_matches.join(loads.select(LOAD_ID, "master_bol_status"), LOAD_ID),
            "bill",
            "left",
        )
        .select(
            *grouped_bills.drop("bill").columns,
            *alias_columns(
                fields_agreeing=coalesce_zero("fields"),
                best_loads=coalesce_zero("members"),
            ),
            LOAD_ID,
            "master_bol_status",
        )
    )
