"""Fiscal period close: incurred freight, billed freight and the resulting accrual balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import AMOUNT_TYPE, coalesce_zero
from laneledger.operators.calendar import with_fiscal_day
from laneledger.operators.joins import left_join_all
from laneledger.session import checkpoint
from laneledger.sources.schemas import LOAD_ID

ACCOUNT_KEYS = ("reporting_cc", "gl_acc")
BALANCE_TYPE = "decimal(38,4)"


def _aggregate_postings(
    facts: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
    fiscal_days: DataFrame,
) -> DataFrame:
    """Sum incurred and billed amounts per cost centre, account and period, omitting periods without postings."""
    delivered_loads = (
        facts.where(
            (col("master_bol_status") == "Delivered") & isnotnull("fiscal_year")
        )
        .withColumn("amount", col("total_invoice_amount").try_cast(AMOUNT_TYPE))
        .select(
            LOAD_ID, "invoice_date", "amount", col("year_period").alias("incurred_in")
        )
        .where(isnotnull("amount"))
    )
    min_cost_centers = cost_centers.groupBy(LOAD_ID).agg(
        F.min("reporting_cc").alias("reporting_cc")
    )
    zero = lit(0).cast(AMOUNT_TYPE)
    entries = array(
        struct(
            *alias_columns(year_period="incurred_in", incurred="amount", billed=zero)
        ),
        struct(
            *alias_columns(year_period="year_period", incurred=zero, billed="amount")
        ),
    )
    return (
        with_fiscal_day(
            left_join_all(delivered_loads, min_cost_centers, accounts),
            fiscal_days,
            "invoice_date",
        )
        .select(*ACCOUNT_KEYS, inline(entries))
        .where(isnotnull("year_period"))
        .groupBy(*ACCOUNT_KEYS, "year_period")
        .agg(*alias_columns(incurred=F.sum("incurred"), billed=F.sum("billed")))
    )


def close_periods(
    facts: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
    fiscal_days: DataFrame,
) -> DataFrame:
    """Compute period balances per cost centre and ledger account, from the pair's first posting to the latest overall.

    A delivered load's invoice amount is incurred in the period of its report date, and billed in the period of its
    invoice date if that date is in the calendar. Periods without postings carry the balance forward. A load with
    several cost centres is assigned to the lowest. Loads are aggregated first, so the running balance window
    has only one row per period.
    """
    postings = checkpoint(
        _aggregate_postings(facts, cost_centers, accounts, fiscal_days)
    )
    last_period = postings.agg(F.max("year_period")).first()[0]
    calendar_periods = (
        fiscal_days.where(col("year_period") <= lit(last_period))
        .agg(collect_set("year_period"))
        .scalar()
    )
    period_spine = (
        postings.groupBy(*ACCOUNT_KEYS)
        .agg(F.min("year_period").alias("first_period"))
        .withColumn("periods", calendar_periods)
        .withColumn("year_period", explode("periods"))
        .where(col("year_period") >= col("first_period"))
    )
    incurred = col("incurred")
    billed = col("billed")
    net_change = incurred - billed
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*ACCOUNT_KEYS).orderBy("year_period")
    )
    measures = {
        "opening_balance": closing_balance - net_change,
        "incurred": incurred,
        "billed": billed,
        "closing_balance": closing_balance,
    }
    return (
        postings.unionByName(period_spine, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEYS, "year_period")
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in ("incurred", "billed"))
        )
        .select(
            *ACCOUNT_KEYS,
            "year_period",
            *(
                measure.cast(BALANCE_TYPE).alias(name)
                for name, measure in measures.items()
            )
        )
    )
