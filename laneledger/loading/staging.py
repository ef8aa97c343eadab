"""Stage freight bills and reload the current year from a new file delivery.

The staging store has two tables: one for current-year feeds and one for all other feeds. A reload
overwrites only the current-year table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    raise_error,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero, total
from laneledger.functions.rules import is_false_or_null
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.feeds import is_from_feeds
from laneledger.sources.csv_files import read_bill_delivery
from laneledger.sources.files import HadoopDirectory
from laneledger.sources.schemas import conform_to_schema
from laneledger.sources.store import Store
from laneledger.sources.tables import get_staging_store, table_path

BILLS_TABLE = "freight_bills"
CLOSED_FEEDS = "closed_feeds"
CURRENT_FEEDS = "current_feeds"


def stage_bills(
    staging: Store, bills: DataFrame, years: YearPair = DEFAULT_YEARS
) -> None:
    """Atomically overwrite the staging store with ``bills``, for the initial load or a year-end rollover."""
    is_current = is_from_feeds(years, year=years.current)
    staging.replace_together(
        {
            CLOSED_FEEDS: bills.where(is_false_or_null(is_current)),
            CURRENT_FEEDS: bills.where(is_current),
        }
    )


def open_staging(
    spark: SparkSession, data_dir: str, years: YearPair = DEFAULT_YEARS
) -> Store:
    """Open the staging store, seeding it from the source table on first use and re-splitting it if ``years`` changed."""
    staging = get_staging_store(spark, data_dir, BILLS_TABLE)
    is_current = is_from_feeds(years, year=years.current)
    if not staging.table(CURRENT_FEEDS).exists():
        if HadoopDirectory(spark, data_dir).has(f"{BILLS_TABLE}.parquet"):
            stage_bills(
                staging,
                conform_to_schema(
                    spark.read.parquet(table_path(data_dir, BILLS_TABLE)), BILLS_TABLE
                ),
                years,
            )
        return staging
    current_df = staging.table(CURRENT_FEEDS).read()
    closed_df = (
        staging.table(CLOSED_FEEDS).read()
        if staging.table(CLOSED_FEEDS).exists()
        else current_df.limit(0)
    )
    if not closed_df.where(is_current).union(current_df.where(~is_current)).isEmpty():
        # If a feed appears in both tables, keep only its rows from the closed table.
        closed_feed_names = [
            row.feed for row in closed_df.select("feed").distinct().collect()
        ]
        stage_bills(
            staging,
            closed_df.union(current_df.where(~col("feed").isin(closed_feed_names))),
            years,
        )
    return staging


def reload_current_feeds(
    staging: Store, delivery_dir: str, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Atomically overwrite all current-year feeds with the CSV files in ``delivery_dir``.

    A current-year feed missing from the delivery ends up empty. A delivery that is missing columns, is unreadable
    or contains rows from other feeds is rejected and changes nothing.

    Returns one row per stored feed with its row counts before and after, its spend and its count of null PO numbers.
    """
    is_current = is_from_feeds(years, year=years.current)
    error_message = format_string(
        "The delivery holds rows of the feed %s, which is not current", "feed"
    )
    delivery = read_bill_delivery(staging.spark, delivery_dir)
    delivery = delivery.withColumn(
        "feed", when(is_current, col("feed")).otherwise(raise_error(error_message))
    )

    before_df = staging.read_all() if staging.names() else delivery.limit(0)
    staging.table(CURRENT_FEEDS).replace(delivery)
    metrics = alias_columns(
        rows_after=count("*"),
        spend_after=total("settlement_total"),
        null_po_rows=count_if(isnull("po_number")),
    )
    summary_df = staging.read_all().groupBy("feed").agg(*metrics)
    return summary_df.join(before_df.groupBy("feed").count(), "feed", "left").select(
        "feed",
        *alias_columns(reloaded=is_current, rows_before=coalesce_zero("count")),
        *summary_df.columns[1:],
    )
