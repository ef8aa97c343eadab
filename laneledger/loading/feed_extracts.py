"""Stage raw bill extracts from finance. Each feed has its own schema and no column identifying the feed."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from laneledger.functions.columns import alias_columns
from laneledger.functions.rules import is_false_or_null
from laneledger.loading.staging import CLOSED_FEEDS, CURRENT_FEEDS
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.feeds import (
    ACCRUAL,
    LINE_HAUL,
    STOCK_TRANSFER,
    Feed,
    get_feeds,
)
from laneledger.sources.schemas import FREIGHT_BILLS, SchemaError
from laneledger.sources.store import Store, StoredTable

# Source headers that differ from the staging column name, keyed by feed family and kind. None is a wildcard.
FEED_HEADERS = {
    (None, None): {
        "division": "Divison_",
        "region_name": "Region",
        "network_name": "Network",
        "scac": "Invoice_SCAC",
    },
    (LINE_HAUL, None): {"dest_cc": "Reporting_CC"},
    (None, ACCRUAL): {"settlement_total": "Carrier_Charge"},
    (STOCK_TRANSFER, ACCRUAL): {"invoice_match": "Match"},
    (LINE_HAUL, ACCRUAL): {"actual_ship": "Ship_Date", "scac": "Carrier_SCAC"},
}

# Columns that are only available once a move has been billed.
BILLED_COLUMNS = {
    "carrier_mode",
    "gl_account_match",
    "invoice_number",
    "invoice_date",
    "invoice_gl",
    "invoice_weight",
}

ColumnMapping = dict[str, str]


def get_column_mapping(feed: Feed) -> ColumnMapping:
    """Map each staging column that the feed provides to its source header."""
    excluded_columns = BILLED_COLUMNS if feed.kind == ACCRUAL else {"invoice_match"}
    if (feed.family, feed.kind) == (LINE_HAUL, ACCRUAL):
        excluded_columns = excluded_columns | {"origin_cc"}
    mapping = {name: name for name in FREIGHT_BILLS.names[1:]}
    for (family, kind), overrides in FEED_HEADERS.items():
        if family in (None, feed.family) and kind in (None, feed.kind):
            mapping |= overrides
    return {
        name: header for name, header in mapping.items() if name not in excluded_columns
    }


def _filter_present_columns(
    mapping: ColumnMapping, extract: DataFrame
) -> ColumnMapping:
    present_headers = {header.lower() for header in extract.columns}
    return {
        name: header
        for name, header in mapping.items()
        if header.lower() in present_headers
    }


def _infer_column_mapping(extract: DataFrame) -> ColumnMapping:
    """Infer the column mapping of an unknown feed from the recognized headers in its extract."""
    identity_mapping = {name: name for name in FREIGHT_BILLS.names[1:]}
    return reduce(
        operator.or_,
        (
            _filter_present_columns(mapping, extract)
            for mapping in (*FEED_HEADERS.values(), identity_mapping)
        ),
    )


def to_staging_schema(
    feed_name: str, extract: DataFrame, mapping: ColumnMapping
) -> DataFrame:
    """Conform the extract to the ``freight_bills`` schema, adding the feed name and nulls for missing columns."""
    columns = {"feed": lit(feed_name)} | {
        name: col(header) for name, header in mapping.items()
    }
    typed_columns = {
        field.name: columns.get(field.name, lit(None)).cast(field.dataType)
        for field in FREIGHT_BILLS
    }
    return extract.select(*alias_columns(**typed_columns))


def stage_extracts(
    staging: Store,
    quarantine: StoredTable,
    extracts: Mapping[str, DataFrame],
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Overwrite each delivered feed in the staging store and return the delivery's stored rows with their ``outcome``.

    ``extracts`` is keyed by feed name. Feeds missing from the delivery are unchanged. Rows from feeds not defined
    for ``years`` overwrite ``quarantine`` and are reported as ``unknown_feed``. If any extract lacks a required
    header, a ``SchemaError`` lists all missing headers and nothing is written. Both years are staged atomically,
    so a malformed value or an interruption leaves all staged feeds unchanged.
    """
    known_feeds = {
        feed.name: feed for feed in get_feeds(years) if feed.name in extracts
    }
    mappings = {
        name: (
            get_column_mapping(known_feeds[name])
            if name in known_feeds
            else _infer_column_mapping(extracts[name])
        )
        for name in extracts
    }
    missing_headers = {
        name: [
            header
            for column, header in mapping.items()
            if column not in _filter_present_columns(mapping, extracts[name])
        ]
        for name, mapping in mappings.items()
    }
    if any(missing_headers.values()):
        raise SchemaError(
            {name: headers for name, headers in missing_headers.items() if headers}
        )

    def union_extracts(feed_names: list[str]) -> DataFrame:
        empty_df = staging.spark.read.schema(FREIGHT_BILLS).parquet()
        return reduce(
            DataFrame.union,
            (
                to_staging_schema(name, extracts[name], mappings[name])
                for name in feed_names
            ),
            empty_df,
        )

    replacements = {}
    for table_name, year in zip((CLOSED_FEEDS, CURRENT_FEEDS), years):
        table, feed_names = staging.table(table_name), [
            name for name, feed in known_feeds.items() if feed.year == year
        ]
        if not table.exists():
            replacements[table_name] = union_extracts(feed_names)
        elif feed_names:
            replacements[table_name] = (
                table.read()
                .where(is_false_or_null(col("feed").isin(feed_names)))
                .union(union_extracts(feed_names))
            )
    # Quarantine unknown feeds first, so a failure after staging cannot lose their rows.
    unknown_df = quarantine.replace(
        union_extracts([name for name in extracts if name not in known_feeds])
    )
    staging.replace_together(replacements)
    staged_df = staging.read_all().where(col("feed").isin(list(known_feeds)))
    return staged_df.withColumn("outcome", lit("staged")).union(
        unknown_df.withColumn("outcome", lit("unknown_feed"))
    )
