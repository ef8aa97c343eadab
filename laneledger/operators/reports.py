"""Reports and searches over the shipment master.

Reports count master rows, so a load with several rows counts several times. They accept the full master or the
weighted rows of ``master.build_preaggregated_master``. Searches preserve all input columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    format_string,
    isnotnull,
    lit,
    trunc,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column, alias_columns
from laneledger.functions.numbers import (
    conditional_sum,
    format_dollars,
    coalesce_zero,
    positive_ratio,
    ratio,
    rounded_quotient,
)
from laneledger.functions.rules import any_of, first_matching_label
from laneledger.functions.text import (
    lane_name,
    regex_full_match,
    matches_wildcard,
    mentions,
    is_truthy,
    starts_with_ignore_case,
)
from laneledger.functions.times import to_utc_date, utc_timestamp_literal
from laneledger.sources.schemas import LOAD_ID

REFERENCE_NUMBER_COLUMNS = ("pro_number", "po_number", "sap_bol_number", "order_number")
ORIGIN_ID_COLUMNS = ("origin_location_code", "origin_site_name", "origin_zip")

# The master columns required by ``origin_monthly_shipments`` and ``linehaul_yearly_shipments``.
SHIPPED_COLUMNS = (
    "actual_shipped",
    "origin_city",
    "origin_site_name",
    "origin_state",
    "bol_number",
    "carrier_mode",
)

# Settlement amounts are scaled to integers by this factor so that their sums are exact.
UNITS_PER_DOLLAR = 10**8


def _is_created_in_year(year: int) -> Column:
    created_at = col("shipment_created_date")
    return (created_at >= utc_timestamp_literal(date(year, 1, 1))) & (
        created_at < utc_timestamp_literal(date(year + 1, 1, 1))
    )


class MasterAggregator:
    """Builds aggregate expressions over the master, weighted by the ``master_rows`` column if present."""

    def __init__(self, master: DataFrame):
        self.weight = (
            col("master_rows")
            if "master_rows" in master.columns
            else lit(1).cast("long")
        )

    def count(self, condition: Column | None = None) -> Column:
        return (
            F.sum(self.weight)
            if condition is None
            else conditional_sum(self.weight, condition)
        )

    def sum(self, value: ColumnOrName) -> Column:
        return F.sum(as_column(value) * self.weight)

    def mean(self, value: ColumnOrName) -> Column:
        return ratio(self.sum(value), self.count(isnotnull(value)))


def top_lanes(master: DataFrame, fiscal_year: int, count: int) -> DataFrame:
    """Return a fiscal year's top combinations of state-to-state lane and mode, by descending shipment count."""
    group_keys = ["lane_state_to_state", "carrier_mode"]
    aggregator = MasterAggregator(master)
    return (
        master.where(col("fiscal_year") == fiscal_year)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                shipment_count=aggregator.count(),
                total_weight=aggregator.sum("actual_weight"),
                avg_cost=aggregator.mean("total_invoice_amount"),
                avg_distance=aggregator.mean("distance_miles"),
            )
        )
        .orderBy(desc("shipment_count"), *map(asc_nulls_last, group_keys))
        .limit(count)
    )


def carrier_performance(master: DataFrame, year: int) -> DataFrame:
    """Aggregate the invoiced shipments created in a calendar year per carrier, ordered by descending spend."""
    aggregator = MasterAggregator(master)
    return (
        master.where(_is_created_in_year(year) & (col("total_invoice_amount") > 0))
        .groupBy("carrier_name", "scac")
        .agg(
            *alias_columns(
                shipments=aggregator.count(),
                avg_cost_per_lb=aggregator.mean(
                    positive_ratio("total_invoice_amount", "actual_weight")
                ),
                avg_service_days=aggregator.mean("service_days"),
                total_spend=aggregator.sum("total_invoice_amount"),
            )
        )
        .orderBy(desc("total_spend"))
    )


def monthly_spend(master: DataFrame, year: int) -> DataFrame:
    """Aggregate shipment count, spend and weight by creation month for a calendar year."""
    aggregator = MasterAggregator(master)
    return (
        master.where(_is_created_in_year(year))
        .groupBy(
            trunc(to_utc_date("shipment_created_date"), "month").alias("created_month")
        )
        .agg(
            *alias_columns(
                shipments=aggregator.count(),
                total_spend=aggregator.sum("total_invoice_amount"),
                avg_cost_per_shipment=aggregator.mean("total_invoice_amount"),
                total_weight=aggregator.sum("actual_weight"),
            )
        )
        .orderBy("created_month")
    )


def spot_usage(master: DataFrame, since: str | date) -> DataFrame:
    """Aggregate spot market usage and cost of delivered inbound truckloads per fiscal period.

    ``not_spot`` covers only rows whose spot reference is set to something other than ``true``;
    ``non_spot_total`` covers every row that is not spot, including those without the reference.
    """
    is_spot = col("is_spot")
    units = col("units")
    aggregator = MasterAggregator(master)
    spot_units = when(is_spot, units)
    settlement_amount = col("settlement_amount").try_cast("decimal(28,8)")

    def sum_as_dollars(value: Column) -> Column:
        return format_dollars(F.round(aggregator.sum(value), -8) / UNITS_PER_DOLLAR)

    priced_spot_count = aggregator.count(spot_units.isNotNull()).cast("decimal(19,0)")
    return (
        master.where(
            (col("drop_latest") >= utc_timestamp_literal(since))
            & (col("carrier_mode") == "Truckload")
            & (col("master_bol_status") == "Delivered")
            & col("bol_number").contains("IB")
        )
        .select(
            "fiscal_year",
            "fiscal_period",
            "spot_used",
            aggregator.weight.alias("master_rows"),
            *alias_columns(
                is_spot=is_truthy("spot_used"),
                units=(settlement_amount * UNITS_PER_DOLLAR).cast("decimal(28,0)"),
            ),
        )
        .groupBy("fiscal_year", "fiscal_period")
        .agg(
            *alias_columns(
                spot_shipments=aggregator.count(is_spot),
                total_shipments=aggregator.count(),
                spot_pct=rounded_quotient(
                    aggregator.count(is_spot) * 100, aggregator.count(), 2
                ).cast("double"),
                spot_total=sum_as_dollars(spot_units.otherwise(0)),
                avg_spot=format_dollars(
                    rounded_quotient(
                        aggregator.sum(spot_units),
                        priced_spot_count * UNITS_PER_DOLLAR,
                        0,
                    )
                ),
                total_rate=sum_as_dollars(units),
                not_spot=sum_as_dollars(
                    when(col("spot_used") != "true", units).otherwise(0)
                ),
                non_spot_total=sum_as_dollars(when(~is_spot, units).otherwise(0)),
            )
        )
        .orderBy(asc_nulls_last("fiscal_year"), "fiscal_period")
    )


def is_shipped_from(cities: Sequence[str]) -> Column:
    return col("actual_shipped").isNotNull() & mentions("origin_city", *cities)


def is_shipped_linehaul(mode: str | None) -> Column:
    matches_mode = col("carrier_mode").eqNullSafe(mode)
    return (
        col("bol_number").contains("LH")
        & col("actual_shipped").isNotNull()
        & matches_mode
    )


def origin_monthly_shipments(master: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Count shipments per month and shipper, for origins whose city contains any string in ``cities``."""
    ship_date = to_utc_date("actual_shipped")
    month = format_string("%04d/%02d", F.year(ship_date), F.month(ship_date))
    return (
        master.where(is_shipped_from(cities))
        .groupBy(month.alias("month_year"), "origin_site_name")
        .agg(MasterAggregator(master).count().alias("shipments"))
        .orderBy("month_year", asc_nulls_last("origin_site_name"))
    )


def linehaul_yearly_shipments(master: DataFrame, mode: str | None) -> DataFrame:
    """Count line-haul shipments of one mode per year and origin state. ``None`` matches rows with a null mode."""
    return (
        master.where(is_shipped_linehaul(mode))
        .groupBy(
            F.year(to_utc_date("actual_shipped")).alias("shipped_year"),
            "origin_state",
            "carrier_mode",
        )
        .agg(MasterAggregator(master).count().alias("shipments"))
        .orderBy("shipped_year")
    )


def lane_type_loads(master: DataFrame) -> DataFrame:
    """Count distinct loads that have an owner, by origin and destination address type, mode, status and owner."""
    lane_type = lane_name("origin_addr_type", "dest_addr_type").alias("lane_type")
    return (
        master.where(col("load_owner").isNotNull())
        .groupBy(lane_type, "carrier_mode", "master_bol_status", "load_owner")
        .agg(count_distinct(LOAD_ID).alias("load_count"))
    )


def master_freshness(master: DataFrame) -> DataFrame:
    """Return one row with the master's latest update time, row count and count of rows with an order number."""
    aggregator = MasterAggregator(master)
    return master.agg(
        *alias_columns(
            last_updated=F.max("last_updated"),
            master_rows=coalesce_zero(aggregator.count()),
            rows_with_order=coalesce_zero(aggregator.count(isnotnull("order_number"))),
        )
    )


def _plant_pair() -> Column:
    return lane_name("origin_plant_id", "dest_plant_id")


def has_plant_pair(fiscal_year: int, prefix: str) -> Column:
    return (col("fiscal_year") == fiscal_year) & starts_with_ignore_case(
        _plant_pair(), prefix
    )


def bol_number_conditions(listed: str, wildcards: Sequence[str]) -> dict[str, Column]:
    return {
        "list": regex_full_match("bol_number", listed),
        "wildcard": matches_wildcard("bol_number", wildcards),
    }


def any_column_contains(columns: Sequence[str], text: str) -> Column:
    return any_of(mentions(column, text) for column in columns)


def matches_load_id(load_id: str) -> Column:
    return col(LOAD_ID) == load_id


def dc_pair_extract(master: DataFrame, fiscal_year: int, prefix: str) -> DataFrame:
    """Return a fiscal year's rows whose plant pair, ``dc_to_dc``, starts with ``prefix`` (case-insensitive)."""
    return master.where(has_plant_pair(fiscal_year, prefix)).select(
        _plant_pair().alias("dc_to_dc"), "*"
    )


def direction_extract(master: DataFrame, directions: Sequence[str]) -> DataFrame:
    return master.where(col("direction").isin(list(directions)))


def bol_number_search(
    master: DataFrame, listed: str, wildcards: Sequence[str]
) -> DataFrame:
    """Return rows whose BOL number fully matches the regular expression ``listed`` or a wildcard pattern."""
    conditions = bol_number_conditions(listed, wildcards)
    matched_df = master.where(conditions["list"] | conditions["wildcard"])
    return matched_df.select(first_matching_label(conditions).alias("found_by"), "*")


def fragment_search(master: DataFrame, columns: Sequence[str], text: str) -> DataFrame:
    """Return rows where any of ``columns`` contains the literal ``text`` (case-insensitive)."""
    return master.where(any_column_contains(columns, text))


def load_lookup(master: DataFrame, load_id: str) -> DataFrame:
    return master.where(matches_load_id(load_id))
