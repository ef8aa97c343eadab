"""Ingest CSV extracts of carrier status messages, one delivery at a time.

Each delivery is written to its own table in a single pass, partitioned by ``outcome``. Deliveries can therefore
be loaded in any order, and reloading one overwrites its previous data.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.operators.joins import skew_join_aggregate
from laneledger.operators.tracking import (
    ACCEPTED,
    summarize_validation_outcomes,
    with_validation_outcome,
    parse_message_times,
)
from laneledger.sources.csv_files import read_status_extract
from laneledger.sources.schemas import LOAD_ID, STATUS_EVENTS
from laneledger.sources.store import Store
from laneledger.sources.tables import compute_files_fingerprint

# Matches files in a delivery's accepted partition: <data directory>/<partition>/<file name>.
_ACCEPTED_FILE_PATTERN = re.compile(
    rf".*/[0-9]{{10}}-[0-9a-f]{{12}}/outcome={ACCEPTED}/[^/]+"
)


def _load_delivery(
    deliveries: Store,
    csv_dir: str,
    header_mapping: Mapping[str, str] | None,
    delivery: str | None,
    ignore_extra_fields: bool,
) -> DataFrame:
    """Load a delivery and return its stored rows. Ingestion is skipped if the files and options are unchanged."""
    spark = deliveries.spark
    delivery = delivery or str(csv_dir).rstrip("/").rpartition("/")[2]
    table = deliveries.table(delivery)
    fingerprint = f"{compute_files_fingerprint(spark, [str(csv_dir)])} {header_mapping} {ignore_extra_fields}"
    if table.stamp() != fingerprint:
        extract = read_status_extract(
            spark, csv_dir, header_mapping, ignore_extra_fields=ignore_extra_fields
        )
        raw_record = when(col("outcome") != ACCEPTED, struct(*extract.columns))
        validated_df = with_validation_outcome(extract).withColumns(
            {"as_written": raw_record, "delivery": lit(delivery)}
        )
        parsed_df = parse_message_times(validated_df).select(
            *STATUS_EVENTS.names, "delivery", "as_written", "outcome"
        )
        table.replace(parsed_df, partition_by=["outcome"], stamp=fingerprint)
    return table.read()


def load_status_files(
    deliveries: Store,
    csv_dir: str,
    header_mapping: Mapping[str, str] | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Load the extracts in ``csv_dir`` and return a validation summary by outcome and status code.

    ``delivery`` is the delivery name and defaults to the directory name. ``header_mapping`` maps CSV headers to
    column names. Read valid rows with ``tables.read_accepted_rows`` and the rest with ``read_quarantined_rows``.
    """
    return summarize_validation_outcomes(
        _load_delivery(
            deliveries, csv_dir, header_mapping, delivery, ignore_extra_fields=False
        )
    )


def load_spreadsheet_exports(
    deliveries: Store,
    csv_dir: str,
    header_mapping: Mapping[str, str] | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Load spreadsheet exports like ``load_status_files``, but return each stored row with its ``outcome``.

    In a system-generated extract, an extra field means the columns are misaligned, so the record is quarantined. In
    a spreadsheet export it is a note typed next to the table, so the field is ignored.
    """
    df = _load_delivery(
        deliveries, csv_dir, header_mapping, delivery, ignore_extra_fields=True
    )
    return df.select(*STATUS_EVENTS.names, "outcome")


def read_quarantined_rows(deliveries: Store) -> DataFrame:
    """Return the raw values of rejected rows from all deliveries, with their ``outcome`` and ``delivery``."""
    return (
        deliveries.read_all()
        .where(col("outcome") != ACCEPTED)
        .select("as_written.*", "outcome", "delivery")
    )


def find_undated_messages(events: DataFrame) -> DataFrame:
    """Return messages with a null ``actual_date``.

    Validation rejects these, so the scan is skipped if every input file is in a delivery's accepted partition.
    """
    files = events.inputFiles()
    all_accepted = files and all(map(_ACCEPTED_FILE_PATTERN.fullmatch, files))
    return events.limit(0) if all_accepted else events.where(isnull("actual_date"))


def with_delivery_counts(df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Add per-load counts of accepted messages (``status_rows``) and their distinct deliveries (``delivery_count``)."""
    count_exprs = {
        "status_rows": count("*"),
        "delivery_count": count_distinct("delivery"),
    }
    joined_df = skew_join_aggregate(
        df,
        accepted_df.groupBy(LOAD_ID).agg(*alias_columns(**count_exprs)),
        [LOAD_ID],
        "left",
    )
    return joined_df.withColumns({name: coalesce_zero(name) for name in count_exprs})
