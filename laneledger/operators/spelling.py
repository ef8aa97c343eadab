"""Fuzzy matching to suggest facility names for unmatched site names on bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    length,
    levenshtein,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    trim,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.text import ascii_upper
from laneledger.operators.activity import explode_bill_endpoints
from laneledger.operators.joins import skew_join_aggregate, look_up
from laneledger.session import checkpoint

NGRAM_LENGTH = 3


def _generate_ngrams(names: DataFrame, max_edits: int, step: int) -> DataFrame:
    """Explode each ``spelling`` into n-grams that start ``step`` characters apart.

    All spellings get the same padding, which preserves edit distances and gives short names enough n-grams.
    """
    padded = concat("spelling", lit("$" * NGRAM_LENGTH * (max_edits + 1)))
    start_positions = sequence(lit(1), length(padded) - NGRAM_LENGTH + 1, lit(step))
    exploded = names.withColumn("start", explode(start_positions))
    return exploded.withColumn("piece", substring(padded, col("start"), NGRAM_LENGTH))


def fuzzy_match_names(
    names: DataFrame, known_names: DataFrame, max_edits: int
) -> DataFrame:
    """Match each ``name`` to the closest known name within ``max_edits``, ignoring case and surrounding spaces.

    N-gram blocking avoids a cross join. Each known name is indexed by its ``max_edits + 1`` rarest
    non-overlapping n-grams. An edit changes at most one of them, so any name within ``max_edits`` contains
    at least one at nearly the same position, and the n-gram join has no false negatives.
    """

    def normalize_names(df: DataFrame) -> DataFrame:
        return (
            df.select("name", ascii_upper(trim("name")).alias("spelling"))
            .dropna()
            .distinct()
        )

    known_ngrams = _generate_ngrams(
        normalize_names(known_names), max_edits, step=NGRAM_LENGTH
    )
    rarity_window = Window.partitionBy("name").orderBy("count", "start")
    ngram_index = (
        known_ngrams.join(known_ngrams.groupBy("piece").count(), "piece")
        .withColumn("rarity", row_number().over(rarity_window))
        .where(col("rarity") <= max_edits + 1)
        .select(
            "piece",
            *alias_columns(
                suggested_name="name", known_spelling="spelling", known_start="start"
            )
        )
    )
    return (
        _generate_ngrams(normalize_names(names), max_edits, step=1)
        .join(ngram_index, "piece")
        .where(F.abs(col("start") - col("known_start")) <= max_edits)
        .withColumn(
            "edit_distance", levenshtein("spelling", "known_spelling", max_edits)
        )
        .where(col("edit_distance") >= 0)
        .groupBy("name")
        .agg(F.min(struct("edit_distance", "suggested_name")).alias("closest"))
        .select("name", "closest.suggested_name", "closest.edit_distance")
    )


def unmatched_site_suggestions(
    bills: DataFrame, facilities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Count each site name and zip on bills that matches no facility, and suggest the closest facility name."""
    sites = facilities.select("site_name", "zip_5").distinct()
    unmatched = checkpoint(
        explode_bill_endpoints(bills)
        .where(col("site_name").isNotNull())
        .groupBy("site_name", "zip_5")
        .agg(count("*").alias("mentions"))
        .transform(look_up, sites, ["site_name", "zip_5"], "left_anti")
    )
    name_column = col("site_name").alias("name")
    best_matches = fuzzy_match_names(
        unmatched.select(name_column), facilities.select(name_column), max_edits
    )
    zip_lookup = sites.select(
        *alias_columns(suggested_name="site_name", zip_5="zip_5", zip_agrees=lit(True))
    )
    return (
        skew_join_aggregate(
            unmatched,
            best_matches.withColumnRenamed("name", "site_name"),
            ["site_name"],
            "left",
        )
        .transform(look_up, zip_lookup, ["suggested_name", "zip_5"])
        .fillna({"zip_agrees": False})
        .select(
            "site_name",
            "zip_5",
            "mentions",
            "suggested_name",
            "edit_distance",
            "zip_agrees",
        )
    )
