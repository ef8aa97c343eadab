"""Freight billing audits: stale accruals, duplicate bills, unreconciled invoices and dropped spend."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    substring_index,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import (
    AMOUNT_TYPE,
    grand_total,
    coalesce_zero,
    parse_number,
    total,
)
from laneledger.functions.rules import is_false_or_null, first_matching_label
from laneledger.functions.times import read_date
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.feeds import (
    ACCRUAL,
    get_feed_names,
    is_from_feeds,
    is_eligible,
    is_open_accrual,
)
from laneledger.operators.grouping import deduplicate_wide_rows
from laneledger.operators.invoices import INVOICE_HEADER_FIELDS
from laneledger.operators.joins import left_join_all
from laneledger.sources.schemas import LOAD_ID


def accrual_invoice_match(
    bills: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Match each accrual to the bills with the same feed family and BOL.

    An accrual that is billed but still open double-counts the move; one that is closed but was never
    billed leaves the move uncounted.
    """
    family = substring_index("feed", "_", 1).alias("family")
    is_accrual = is_from_feeds(years, kind=ACCRUAL)
    accrual_totals = (
        bills.where(is_accrual)
        .groupBy(family, "feed", "bol", "invoice_match")
        .agg(*alias_columns(accrual_rows=count("*"), accrued=total("settlement_total")))
    )
    bill_totals = (
        bills.where(is_from_feeds(years) & ~is_accrual)
        .groupBy(family, "bol")
        .agg(*alias_columns(bill_rows=count("*"), billed=total("settlement_total")))
    )
    is_open = is_open_accrual(years)
    is_billed = isnotnull("bill_rows")
    finding_rules = {
        "counted_twice": is_open & is_billed,
        "not_counted": is_false_or_null(is_open) & ~is_billed,
    }
    return accrual_totals.join(bill_totals, ["family", "bol"], "left").select(
        "feed",
        "bol",
        "invoice_match",
        "accrual_rows",
        "accrued",
        *alias_columns(
            bill_rows=coalesce_zero("bill_rows"),
            billed=coalesce_zero("billed"),
            finding=first_matching_label(finding_rules, "agrees"),
        ),
    )


def find_double_counted_accruals(
    bills: DataFrame, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Return the staged accruals to reverse: those that ``accrual_invoice_match`` flags as ``counted_twice``."""
    double_counted = accrual_invoice_match(bills, years).where(
        col("finding") == "counted_twice"
    )
    return bills.join(
        double_counted, ["feed", "bol", "invoice_match"], "left_semi"
    ).select(*bills.columns)


def duplicate_bills(bills: DataFrame, years: YearPair = DEFAULT_YEARS) -> DataFrame:
    """Find moves that a carrier billed more than once for the same amount, with the excess amount billed."""
    amount = col("settlement_total")
    bill_rows = col("bill_rows")
    return (
        bills.where(
            ~is_from_feeds(years, kind=ACCRUAL) & col("bol").isNotNull() & (amount > 0)
        )
        .groupBy("bol", "scac", amount)
        .agg(
            *alias_columns(
                bill_rows=count("*"),
                invoice_numbers=count_distinct("invoice_number"),
                # A second count_distinct would make Spark process every bill three times; feed has low cardinality.
                feeds=size(collect_set("feed")).cast("long"),
                first_invoice_date=F.min("invoice_date"),
                last_invoice_date=F.max("invoice_date"),
            )
        )
        .where(bill_rows > 1)
        .withColumns(
            {
                "finding": first_matching_label(
                    {"rebilled": col("invoice_numbers") > 1}, default="repeated"
                ),
                "excess_amount": (amount * (bill_rows - 1)).cast(AMOUNT_TYPE),
            }
        )
    )


def settlement_reconciliation(price_charges: DataFrame, bills: DataFrame) -> DataFrame:
    """Reconcile the transport system's settled amounts against the finance extracts by invoice number."""
    has_invoice_number = col("invoice_number").isNotNull()
    sheet_totals = (
        price_charges.where(has_invoice_number)
        .groupBy("invoice_number")
        .agg(
            *alias_columns(
                sheet_amount=F.max(parse_number("settlement_total", AMOUNT_TYPE)),
                on_sheet=lit(True),
            )
        )
    )
    bill_totals = (
        deduplicate_wide_rows(bills.where(has_invoice_number))
        .groupBy("invoice_number")
        .agg(
            *alias_columns(
                billed_amount=F.sum("settlement_total").cast(AMOUNT_TYPE),
                on_bill=lit(True),
            )
        )
    )
    difference = (col("billed_amount") - col("sheet_amount")).try_cast(AMOUNT_TYPE)
    finding_rules = {
        "sheet_only": isnull("on_bill"),
        "bill_only": isnull("on_sheet"),
        "no_amount": difference.isNull(),
        "agrees": difference == 0,
    }
    return sheet_totals.join(bill_totals, "invoice_number", "full").select(
        "invoice_number",
        "sheet_amount",
        "billed_amount",
        *alias_columns(
            difference=difference,
            finding=first_matching_label(finding_rules, default="differs"),
        ),
    )


def invoice_total_audit(price_charges: DataFrame) -> DataFrame:
    """Find invoices and quotes whose stated total differs from the sum of their lines by at least one cent."""
    amount = col("amount")
    is_unparseable = isnull("amount")
    return (
        price_charges.withColumn("amount", parse_number("charge_amount", AMOUNT_TYPE))
        .groupBy(*INVOICE_HEADER_FIELDS)
        .agg(
            *alias_columns(
                line_count=count("*"),
                unreadable_lines=count_if(is_unparseable),
                lines_total=grand_total(amount),
            )
        )
        .select(
            LOAD_ID,
            "invoice_number",
            read_date("invoice_date").alias("invoice_date"),
            "line_count",
            "unreadable_lines",
            parse_number("total_amount", AMOUNT_TYPE).alias("stated_total"),
            "lines_total",
        )
        .withColumn("difference", col("stated_total") - col("lines_total"))
        .where(F.abs("difference") >= Decimal("0.01"))
    )


def spend_bridge(
    bills: DataFrame,
    linehaul: DataFrame,
    transfers: DataFrame,
    years: YearPair = DEFAULT_YEARS,
) -> DataFrame:
    """Return each feed's row count, spend and spend change at five stages, from staging to lane assignment."""

    def aggregate_stage_metrics(
        df: DataFrame, stage_filters: dict[str, Column]
    ) -> DataFrame:
        return df.groupBy("feed").agg(
            *(
                count_if(condition).alias(f"{stage}_rows")
                for stage, condition in stage_filters.items()
            ),
            *(
                total("settlement_total", condition).alias(f"{stage}_spend")
                for stage, condition in stage_filters.items()
            ),
        )

    is_classified = col("mode_group").isNotNull()
    staging_filters = {"staged": lit(True), "eligible": is_eligible(years)}
    activity_filters = {
        "activity": lit(True),
        "classified": is_classified,
        "on_lane": is_classified & isnotnull("ship_lane"),
    }
    stages = [*staging_filters, *activity_filters]
    spend_columns = [coalesce_zero(f"{stage}_spend") for stage in stages]
    stage_structs = [
        struct(
            *alias_columns(
                stage_no=lit(stage_number),
                stage=lit(stage),
                row_count=coalesce_zero(f"{stage}_rows"),
                spend=spend,
                spend_change=(spend - previous_spend).cast(AMOUNT_TYPE),
            )
        )
        for stage_number, (stage, spend, previous_spend) in enumerate(
            zip(stages, spend_columns, [None, *spend_columns]), start=1
        )
    ]
    activity = linehaul.unionByName(transfers, allowMissingColumns=True)
    feed_metrics = left_join_all(
        aggregate_stage_metrics(bills.where(is_from_feeds(years)), staging_filters),
        aggregate_stage_metrics(activity, activity_filters),
        key="feed",
    )
    return feed_metrics.select("feed", inline(array(*stage_structs)))


def feed_inventory(bills: DataFrame, years: YearPair = DEFAULT_YEARS) -> DataFrame:
    """Return each feed's row count, spend and status for the given years: ``costed``, ``unknown`` or ``missing``."""
    expected_feeds = bills.sparkSession.range(1).select(
        explode(lit(get_feed_names(years))).alias("feed")
    )
    aggregations = alias_columns(
        row_count=count("is_staged"),
        spend=grand_total("settlement_total").cast("decimal(38,4)"),
    )
    finding_rules = {"unknown": ~is_from_feeds(years), "missing": col("row_count") == 0}
    return (
        bills.withColumn("is_staged", lit(True))
        .unionByName(expected_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(*aggregations)
        .select(
            "feed",
            first_matching_label(finding_rules, default="costed").alias("finding"),
            "row_count",
            "spend",
        )
    )
