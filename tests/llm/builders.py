"""Builders for small test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "ÄÖÜ İstanbul ΟΔΟΣ ẞ e\u0301 \u0301 𝔘𝔫𝔦 😀 中文 no\u00a0break\u2028line \x00 \x1c\x85",
    "It's <|endoftext|> <|ENDOFTEXT|>, isn't it?! 1,234.5 a.b,c (d) \"e\" é. ×. ÿ!",
    "w" * 70_000,
]

# Intermediate and output column names used by the operators, for testing collisions with input columns.
CONFLICTING_COLUMNS = "row key found Score kept count lines group point best node ids part host n_words removed_lines".split()


def generate_text(seed, num_words, per_line=None):
    """Generate random pseudo-words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    ]
    step = per_line or num_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def table(spark, rows, partitions=3, **column_types):
    columns = list(zip(*rows)) or [()] * len(column_types)
    df = spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=pa.schema(column_types))
    )
    return df.repartition(partitions)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, partitions, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )


def assert_input_columns_preserved(result, *replaced_columns):
    """Assert that each conflicting input column appears once and is unchanged unless in ``replaced_columns``."""
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    for name in [*CONFLICTING_COLUMNS, "dotted.name"]:
        assert name.lower() in replaced_columns or set(result[name].to_pylist()) == {
            "mine"
        }


def collect_sorted_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    result = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(result[name].to_pylist() for name in columns or result.column_names))
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def read_parquet_tuples(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]
