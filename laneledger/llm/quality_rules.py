"""Quality rules: two fixed limits, then outliers among the documents of the same language and source.

Each text is measured once. Four statistics that vary in all prose are transformed towards a bell shape: the mean word
length, and the shares of short words, of capitalised words, and of punctuation and symbols. A document is rejected if
together they lie too far, by Mahalanobis distance, from the robust estimate for its group. So a source of code
may be full of symbols, while the same text in a source of prose is rejected. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    asin,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from laneledger.functions.columns import alias_columns
from laneledger.llm.frames import unpack_row
from laneledger.llm.robust import (
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from laneledger.operators.joins import look_up
from laneledger.session import materialize

SPACE, WORD, SYMBOL = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+", "[#*$%&|<>]"
MARK = r"[\p{P}\p{S}]"
CAPITALISED = SPACE + r"\p{Lu}"
WINDOW_WORDS, SHORT_WORD_CHARS = 5, 3
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

# Each share is a count and what it is a share of.
RATIO_COLUMNS = (
    ("n_short_words", "n_words"),
    ("n_capitalised", "n_words"),
    ("n_marks", "word_chars"),
)

# The spreads that a group of copies is granted: of the log of the mean word length, then of the shares' angles.
# They are about a third of those of ordinary prose.
MIN_STDDEVS = (0.015, 0.012, 0.012, 0.006)

# The length at which a text's own sampling noise is taken to equal the spread of its group.
STABLE_WORD_COUNT = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, even where ``use`` reads it inside a lambda."""
    return transform(array(value), use)[0]


def _count_repeated_window_words(words: Column) -> Column:
    """Sorting by hash puts equal windows side by side. Most texts have no two that are equal, and need no sort."""

    def window_hash(_: Column, start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["hash"] for step in (-1, 1))
            return (own["hash"] == before) | (own["hash"] == after)

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, place: least(
                start - get(starts, place - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    def count(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes, lambda own, start: struct(*alias_columns(hash=own, start=start))
            )
        )
        all_differ = F.size(array_distinct(hashes)) == F.size(hashes)
        return when(all_differ, 0).otherwise(
            _let(_let(windows, repeated_starts), covered)
        )

    return _let(
        transform(array_repeat(lit(0), F.size(words) - WINDOW_WORDS + 1), window_hash),
        count,
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts for the whole text; null counts as empty. Only lines with a word count as lines."""
    text = coalesce(text, lit(""))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        statistics = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_short_words": F.size(
                F.filter(words, lambda word: length(word) <= SHORT_WORD_CHARS)
            ),
            "n_capitalised": regexp_count(concat(lit(" "), text), lit(CAPITALISED)),
            "n_marks": regexp_count(text, lit(MARK)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in statistics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        struct(*alias_columns(words=array_remove(split(text, SPACE), ""), lines=lines)),
        counts,
    )


def _build_feature_vector() -> Column:
    """The log of the mean word length, and each share's arcsine root, whose noise does not depend on its level."""
    word_length = log((col("word_chars") + 1) / (col("n_words") + 1))
    return array(
        word_length,
        *(asin(sqrt(col(part) / (col(whole) + 1))) for part, whole in RATIO_COLUMNS)
    )


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    false_alarm_rate: float = 1e-6,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """The ``carry`` columns, the ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``base_failed`` marks a text of under 10 words (null and empty ones too), or with over 20% of them in
    repeated five-word windows. Such rows are not kept, have no distance and do not shape the estimates. Others
    are kept up to the distance that normal statistics would pass with probability ``false_alarm_rate``. A short text
    strays further by chance, so its distance is scaled down; a long one is measured to its end.

    A null in ``groups`` is a value like any other, repeated rows each count, and the only document of a group is
    no outlier. The carried columns are stored beside the statistics, so carry no text that is not needed; an added
    column replaces one of its name. An empty table stays empty.
    """
    group = to_json(struct(*groups)).alias("group")
    measured = docs.select(
        struct(*carry).alias("row"), group, inline(array(text_statistics(col("text"))))
    )
    statistics = measured.columns[2:]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    measured = materialize(measured).withColumns(
        {"base_failed": base_failed, "point": _build_feature_vector()}
    )

    size = len(MIN_STDDEVS)
    estimates = minimum_covariance_determinant(
        measured.where(~base_failed).select("group", "point"), MIN_STDDEVS
    )
    distance = sqrt(
        squared_mahalanobis_distance(size) * n_words / (n_words + STABLE_WORD_COUNT)
    )
    judged = look_up(measured, estimates, "group").withColumn(
        "distance", when(~base_failed, distance)
    )
    kept = ~base_failed & (
        col("distance") ** 2 <= chi_square_quantile(1 - false_alarm_rate, size)
    )
    return unpack_row(
        judged, *statistics, "base_failed", "distance", kept.alias("kept")
    )
