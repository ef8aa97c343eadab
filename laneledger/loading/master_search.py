"""Query the stored shipment master without a full table scan.

* Point lookups by load ID use the files' sort order and Bloom filters.
* Substring searches on BOL and reference numbers use an inverted index of *trigrams* (three-character substrings).
  Each data directory of the master contains its own index. Directories are immutable, so an index never goes stale
  and only the new directory is indexed after an update.
* Freshness and row counts are read from the Parquet footers.
"""

import itertools
import operator
import re
import string
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    least,
    length,
    lit,
    nullif,
    regexp_extract_all,
    sequence,
    substring,
    timestamp_micros,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.rules import any_of
from laneledger.functions.text import ascii_upper
from laneledger.operators import reports
from laneledger.operators.reports import REFERENCE_NUMBER_COLUMNS
from laneledger.session import run_concurrently
from laneledger.sources.layout import CLOCK, NO_TIME
from laneledger.sources.schemas import LOAD_ID
from laneledger.sources.store import StoredTable

INDEXED_COLUMNS = ("bol_number", *REFERENCE_NUMBER_COLUMNS)
NGRAM_SIZE = 3
ASCII_UPPER_TABLE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)

# Approximate number of master rows whose n-grams each task sorts, regardless of table size.
ROWS_PER_INDEX_FILE = 50_000

# substring scans from the start of the string, so long values are split into chunks of this many n-grams.
CHUNK_SIZE = 64

# Trigrams looked up per search, and the maximum searches and candidate loads before falling back to a full scan.
RAREST_GRAMS = 4
MOST_SEARCHES = 32
MOST_LOOKUPS = 1000


def find_load(table: StoredTable, load_id: str) -> DataFrame:
    """Return a load's stored rows, skipping row groups based on min/max statistics and Bloom filters."""
    return reports.load_lookup(table.read(), load_id)


def _build_postings(master: DataFrame) -> DataFrame:
    """Build a posting for each ``gram`` in a load's reference numbers.

    Loads are repartitioned first and their n-grams sorted within each partition, so n-grams are never shuffled.
    The last two n-grams of a value are shorter, so every one- or two-character substring is a prefix of some n-gram.
    """
    references = master.repartition(
        master.count() // ROWS_PER_INDEX_FILE + 1, LOAD_ID
    ).distinct()
    chunk_pattern = lit(
        f"(?s)(?=(.{{1,{CHUNK_SIZE + NGRAM_SIZE - 1}}})).{{1,{CHUNK_SIZE}}}"
    )
    return (
        references.select(LOAD_ID, explode(array(*INDEXED_COLUMNS)).alias("number"))
        .select(
            LOAD_ID,
            explode(regexp_extract_all(ascii_upper("number"), chunk_pattern)).alias(
                "piece"
            ),
        )
        .select(
            "*",
            explode(sequence(lit(1), least(length("piece"), lit(CHUNK_SIZE)))).alias(
                "start"
            ),
        )
        .select(substring("piece", col("start"), NGRAM_SIZE).alias("gram"), LOAD_ID)
        .sortWithinPartitions("gram")
    )


def index_references(table: StoredTable) -> tuple[DataFrame, DataFrame]:
    """Index any unindexed data directories of the master and return all postings and their counts by n-gram."""
    schema = ", ".join(f"{name} string" for name in (LOAD_ID, *INDEXED_COLUMNS))

    def get_or_build(path: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        index_table = StoredTable(table.spark, f"{path}/_trigrams/{name}")
        if not index_table.exists():
            # A concurrent search may commit the same rows first.
            with suppress(FileExistsError):
                index_table.replace(build())
        return index_table.read()

    def index_directory(path: str) -> tuple[DataFrame, DataFrame]:
        postings = get_or_build(
            path,
            "postings",
            lambda: _build_postings(table.spark.read.schema(schema).parquet(path)),
        )
        return postings, get_or_build(path, "counts", postings.groupBy("gram").count)

    postings, counts = zip(
        *run_concurrently(table.spark, index_directory, table.folders())
    )
    return reduce(DataFrame.union, postings), reduce(DataFrame.union, counts)


def _extract_ngrams(fragment: str) -> set[str]:
    """Return the trigrams of the ASCII-uppercased fragment, or the whole fragment if it is shorter than a trigram."""
    normalized = fragment.translate(ASCII_UPPER_TABLE)
    return {
        normalized[start : start + NGRAM_SIZE]
        for start in range(max(len(normalized) - NGRAM_SIZE + 1, 1))
    }


def find_candidate_loads(
    table: StoredTable, searches: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the IDs of all loads containing every fragment of at least one search, plus possible false positives.

    Only the rarest trigrams of each search are looked up, and only the index pages containing them are read.
    """
    (postings, counts), gram_col = index_references(table), col("gram")
    grams_per_search = [
        set().union(*map(_extract_ngrams, fragments)) for fragments in searches
    ]
    frequencies = dict(
        counts.where(gram_col.isin(set().union(*grams_per_search)))
        .groupBy(gram_col)
        .sum("count")
        .collect()
    )
    rarest_grams = [
        sorted(grams, key=lambda gram: (-len(gram), frequencies.get(gram, 0), gram))[
            :RAREST_GRAMS
        ]
        for grams in grams_per_search
    ]
    # A short fragment is a prefix of many trigrams, so only look it up when there is no longer one.
    search_predicates = [
        [gram_col.startswith(gram) for gram in grams if len(gram) == len(grams[0])]
        for grams in rarest_grams
    ]
    has_all_grams = (
        reduce(operator.and_, map(bool_or, predicates))
        for predicates in search_predicates
    )
    matches = (
        postings.where(any_of(itertools.chain(*search_predicates)))
        .groupBy(LOAD_ID)
        .agg(any_of(has_all_grams).alias("is_candidate"))
    )
    return matches.where("is_candidate").select(LOAD_ID)


def _read_candidate_rows(
    table: StoredTable, searches: Sequence[Sequence[str]]
) -> DataFrame:
    """Read the stored rows that may match the searches.

    Falls back to a full scan for too many searches, or for so many candidates that most row groups would be read.
    """
    if 0 < len(searches) <= MOST_SEARCHES and all(map(any, searches)):
        load_ids = [
            row[LOAD_ID]
            for row in find_candidate_loads(table, searches).take(MOST_LOOKUPS + 1)
        ]
        if len(load_ids) <= MOST_LOOKUPS:
            return table.read().where(col(LOAD_ID).isin(load_ids))
    return table.read()


def find_references(table: StoredTable, fragment: str) -> DataFrame:
    """Return the stored rows verified to contain ``fragment``, ignoring case, in any ``REFERENCE_NUMBER_COLUMNS``."""
    return reports.fragment_search(
        _read_candidate_rows(table, [[fragment]]), REFERENCE_NUMBER_COLUMNS, fragment
    )


def find_bol_numbers(
    table: StoredTable, listed: str, wildcards: Sequence[str]
) -> DataFrame:
    """Run ``reports.bol_number_search`` on the stored rows.

    The index is only used when ``listed`` is an alternation of literals, such as ``A1|B2``.
    """
    bol_numbers = listed.split("|") if re.fullmatch(r"[\w |-]*", listed) else [""]
    searches = [pattern.split("%") for pattern in (*bol_numbers, *wildcards)]
    return reports.bol_number_search(
        _read_candidate_rows(table, searches), listed, wildcards
    )


def get_master_freshness(table: StoredTable) -> DataFrame:
    """Compute ``reports.master_freshness`` for the stored master from Parquet footer statistics.

    Footers also count rows superseded by an upsert, so the three required columns are scanned instead until
    ``StoredTable.compact`` has merged the pending upserts.
    """
    partitions = table.partition_paths()
    if not partitions or table.pending_keys() is not None:
        return reports.master_freshness(table.read())
    # Aggregate pushdown requires the V2 Parquet reader. Use a new session to leave the caller's config unchanged.
    session = table.spark.newSession()
    conf_overrides = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    for name, value in (
        table.spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        # Spark core settings cannot be changed at runtime, but file system settings can.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    # The reader resolves column statistics by position, so it needs the files' full schema.
    df = session.read.parquet(*partitions, recursiveFileLookup=True)
    metrics = alias_columns(
        last_updated=F.max(CLOCK),
        master_rows=count("*"),
        rows_with_order=count("order_number"),
    )
    last_updated = timestamp_micros(nullif("last_updated", lit(NO_TIME)))
    return df.agg(*metrics).withColumn("last_updated", last_updated)
