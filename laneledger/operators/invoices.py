"""Price sheets: what each invoice charges for, which invoice is current, and where it was posted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import conditional_sum, parse_number
from laneledger.functions.text import mentions
from laneledger.functions.times import read_date
from laneledger.operators.grouping import max_row_per_key
from laneledger.operators.joins import skew_join_aggregate
from laneledger.sources.schemas import LOAD_ID

# The fields of a price sheet that repeat on each of its lines, and so tell one invoice from another.
INVOICE_HEADER_FIELDS = (
    LOAD_ID,
    "invoice_queue",
    "reason_code",
    "invoice_number",
    "invoice_date",
    "invoice_weight",
    "total_amount",
    "settlement_total",
)


def charge_type_conditions() -> dict[str, Column]:
    """The kinds of charge and the lines that belong to each. A line may belong to several, or none."""
    charge_type = col("charge_type")
    return {
        "line_haul_charges": (
            charge_type.isin("LINE_HAUL", "ITEM")
            | mentions("charge_description", "LINEHAUL", "FAK")
        ),
        "fuel_charges": charge_type.contains("FUEL")
        | mentions("charge_description", "fuel"),
        "accessorial_charges": charge_type == "ACCESSORIAL",
        "discount": charge_type == "DISCOUNT",
        "deficit": charge_type == "DEFICIT",
    }


def _typed_header_fields() -> list[Column]:
    """An invoice's own fields, in the order in which they decide which invoice is the latest."""
    return alias_columns(
        invoice_date=read_date("invoice_date"),
        invoice_number="invoice_number",
        total_invoice_amount=parse_number("total_amount"),
        settlement_amount=parse_number("settlement_total"),
        invoice_weight=parse_number("invoice_weight"),
        invoice_queue="invoice_queue",
        settlement_reason="reason_code",
    )


def invoice_charges(price_charges: DataFrame) -> DataFrame:
    """One row per priced invoice or quote of a load, with its charges summed by kind."""
    kinds = charge_type_conditions()
    return (
        price_charges.where(isnotnull("total_amount"))
        .withColumn("amount", parse_number("charge_amount"))
        .groupBy(*INVOICE_HEADER_FIELDS)
        .agg(
            F.max(read_date("extract_date")).alias("extract_date"),
            *(
                conditional_sum("amount", belongs).alias(kind)
                for kind, belongs in kinds.items()
            ),
            when(bool_or(mentions("charge_description", "yard")), True).alias(
                "yard_pull_charge"
            ),
        )
        .select(
            LOAD_ID, *_typed_header_fields(), "extract_date", *kinds, "yard_pull_charge"
        )
    )


def latest_invoice(price_charges: DataFrame, undated_first: bool = False) -> DataFrame:
    """Each load's most recent invoice. Ties are broken by the other columns, from left to right.

    A quote has no date, so it wins only where nothing is dated, unless ``undated_first`` is set. Most
    readers want only the four leading columns, date to settlement; for them no charge is even read.
    """
    first_by = [isnull("invoice_date")] if undated_first else []
    return max_row_per_key(
        invoice_charges(price_charges), [LOAD_ID], first_by, leading=4
    )


def load_gl_account(price_charges: DataFrame, freight_bills: DataFrame) -> DataFrame:
    """One row per invoiced load, with the greatest ledger account that any of its invoices went to."""
    numbered = col("invoice_number").isNotNull()
    invoices = (
        price_charges.where(numbered).select(LOAD_ID, "invoice_number").distinct()
    )
    accounts = (
        freight_bills.where(numbered & col("invoice_gl").isNotNull())
        .groupBy("invoice_number")
        .agg(F.max("invoice_gl").alias("gl_acc"))
    )
    posted = skew_join_aggregate(invoices, accounts, ["invoice_number"], "left")
    return posted.groupBy(LOAD_ID).agg(F.max("gl_acc").alias("gl_acc"))
