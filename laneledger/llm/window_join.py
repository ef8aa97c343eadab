"""Prefix-filtered join used by ``decontamination`` when the benchmark is too large to broadcast.

The windows stay in a distributed table. Tasks receive only size-bounded Bloom filters: one over all window shingles,
to count them in the corpus, and one over the prefix shingles, to find candidates. Each candidate is shuffled with a
few words of context, joined to its windows and verified. This takes two corpus scans regardless of benchmark size.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from laneledger.functions.columns import expand_struct_once, alias_columns
from laneledger.operators.joins import skew_join_aggregate
from laneledger.session import materialize
from laneledger.sources.key_filter import KeyBloomFilter

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: Column) -> Column:
    lowered = translate(
        coalesce(text.cast("string"), lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def text_key(text: Column) -> Column:
    return unhex(md5(coalesce(text.cast("string"), lit(""))))


def _explode_start_positions(words_col: str, width: Column) -> Column:
    """Generate one row per 1-based start position of ``width`` consecutive words."""
    return explode(
        when(size(words_col) >= width, sequence(lit(1), size(words_col) - width + 1))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, where each window is an array of words."""
    window_length = least(size("words"), lit(window_words))
    items = benchmark.select(
        "item_id", expand_struct_once(struct(extract_words(col("text")).alias("words")))
    )
    starts = items.where(window_length > 0).withColumn(
        "start", _explode_start_positions("words", window_length)
    )
    return materialize(
        starts.select(
            "item_id", F.slice("words", col("start"), window_length).alias("window")
        ).distinct()
    )


def _extract_document_shingles(
    docs: DataFrame, widths: list[int], target_shingles: DataFrame
) -> DataFrame:
    """Return each ``shingle`` that may be in ``target_shingles``, with its text's ``words`` and its position ``at``."""
    width = col("width")
    return (
        docs.select(
            expand_struct_once(
                struct(
                    *alias_columns(
                        text_key=text_key(col("text")), words=extract_words(col("text"))
                    )
                )
            )
        )
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .withColumn("at", _explode_start_positions("words", width))
        .withColumn("shingle", xxhash64(F.slice("words", col("at"), width)))
        .transform(KeyBloomFilter(target_shingles.select("shingle")))
    )


def find_matches_by_join(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each ``text_key`` whose text matches a benchmark window."""
    windows = _build_benchmark_windows(benchmark, window_words)
    window_length = size("window")
    offset = col("offset")
    width = least(window_length, lit(shingle_words))
    shingle_count = window_length - width + 1
    min_matches = greatest(ceil(shingle_count * min_containment - 1e-9), lit(1))
    shingles = materialize(
        windows.select("window")
        .distinct()
        .withColumn("offset", _explode_start_positions("window", width))
        .withColumn("shingle", xxhash64(F.slice("window", offset, width)))
    )
    widths = [row[0] for row in windows.select(width).distinct().collect()]
    corpus_counts = (
        _extract_document_shingles(docs, widths, shingles).groupBy("shingle").count()
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "shingle", offset
        )
    )
    ranked = skew_join_aggregate(
        shingles, corpus_counts, ["shingle"], "left"
    ).withColumn("rarity", rarity_rank)
    prefixes = materialize(
        ranked.where(col("rarity") <= shingle_count - min_matches + 1).select(
            *shingles.columns
        )
    )

    context_start = greatest(col("at") - window_words + 1, lit(1))
    context_columns = alias_columns(
        n_words=size("words"),
        first=context_start,
        around=F.slice("words", context_start, 2 * window_words),
    )
    candidates = _extract_document_shingles(docs, widths, prefixes).select(
        "text_key", "shingle", "at", *context_columns
    )
    start = col("at") - offset + 1

    def shingle_matches(position: Column) -> Column:
        return F.slice("window", position, width) == F.slice(
            "around", start - col("first") + position, width
        )

    in_bounds = (start >= 1) & (start + window_length - 1 <= col("n_words"))
    is_match = when(
        in_bounds,
        size(F.filter(sequence(lit(1), shingle_count), shingle_matches)) >= min_matches,
    )
    matches = candidates.join(prefixes.hint("merge"), "shingle").where(is_match)
    occurrences = materialize(
        matches.select("text_key", "window", (start - 1).alias("start")).distinct()
    )
    hits = occurrences.select(
        "text_key",
        explode(sequence("start", col("start") + window_length - 1)).alias("value"),
    )
    items = occurrences.join(windows, "window").select(
        "text_key", col("item_id").alias("value")
    )

    def collect_sorted_set(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("text_key").agg(
            sort_array(collect_set("value")).alias(output_col)
        )

    return materialize(
        collect_sorted_set(hits, "hit_words").join(
            collect_sorted_set(items, "item_ids"), "text_key"
        )
    )
