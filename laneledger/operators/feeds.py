"""Finance feeds for moves between company sites, and the rules that classify their bills."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from laneledger.functions.columns import expand_struct_once, alias_columns
from laneledger.functions.rules import first_matching_label, to_indicator
from laneledger.functions.text import mentions
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair

LINE_HAUL, STOCK_TRANSFER = "LH", "STO"
INVOICE = "invoice"
EDI = "edi"
ACCRUAL = "accrual"


class Feed(NamedTuple):
    family: str
    kind: str
    year: int

    @property
    def name(self) -> str:
        return f"{self.family.lower()}_{self.kind}_{self.year}"


def get_feeds(years: YearPair) -> list[Feed]:
    """Return the feeds included in costing for the given years. Only the current year has accruals."""
    billing_feed_types = (
        (STOCK_TRANSFER, INVOICE),
        (STOCK_TRANSFER, EDI),
        (LINE_HAUL, INVOICE),
    )
    accrual_feeds = [
        Feed(family, ACCRUAL, years.current) for family in (STOCK_TRANSFER, LINE_HAUL)
    ]
    return [
        Feed(family, kind, year)
        for family, kind in billing_feed_types
        for year in years
    ] + accrual_feeds


# Business units included in costing.
BUSINESS_UNITS = ("HDS", "HDP")
# Carriers whose EDI shuttle bills are not yard moves.
NON_YARD_CARRIERS = ("ACXM", "NRLG")
# Carriers whose EDI shuttle bills are excluded from the closed year.
CLOSED_YEAR_EXCLUDED_CARRIERS = ("NRLG", "CCGY", "ACXM")
# Carrier modes that use a full trailer.
TRUCKLOAD_MODES = ("Truckload", "Intermodal")

STO_RULE_COLUMNS = (
    "sto_expense",
    "hds_transfer_trl",
    "hdp_transfer_trl",
    "yard_shuttle_moves_trl",
    "return_trl",
)
LINEHAUL_RULE_COLUMNS = (
    "lh_expense",
    "contract_trl",
    "overflow_trl",
    "return_trl",
    "lh_trl",
)


def get_feed_names(years: YearPair = DEFAULT_YEARS, **wanted) -> list[str]:
    """Return the names of the feeds with the given ``family``, ``kind`` or ``year``."""
    return [feed.name for feed in get_feeds(years) if feed == feed._replace(**wanted)]


def is_from_feeds(years: YearPair, **wanted) -> Column:
    """Check whether a bill is from a feed with the given ``family``, ``kind`` or ``year``."""
    return col("feed").isin(get_feed_names(years, **wanted))


def is_in_family(family: str) -> Column:
    """Check whether a bill belongs to the feed family, regardless of year. Assumes the bill is eligible."""
    return col("feed").startswith(f"{family.lower()}_")


def is_open_accrual(years: YearPair) -> Column:
    """Check whether a row is an accrual that has not been matched to a bill yet."""
    return is_from_feeds(years, kind=ACCRUAL) & (col("invoice_match") == "No Match")


def is_eligible(years: YearPair) -> Column:
    """Check whether a staged bill qualifies for an activity table."""
    account = col("gl_account_match")
    ship_year = col("ship_year")
    is_eligible_shuttle = (account == "Shuttle") & (
        ~is_from_feeds(years, kind=EDI)
        | ~col("scac").isin(*CLOSED_YEAR_EXCLUDED_CARRIERS)
    )
    is_closed_year_transfer = (ship_year == years.base) & (
        (account == "Transfer") | is_eligible_shuttle
    )
    return (
        (
            is_from_feeds(years, family=STOCK_TRANSFER, year=years.base)
            & is_closed_year_transfer
        )
        | (
            is_from_feeds(years, family=STOCK_TRANSFER, year=years.current)
            & (ship_year == years.current)
        )
        | (is_from_feeds(years, family=LINE_HAUL) & col("bu").isin(*BUSINESS_UNITS))
    )


def with_rule_flags(bills: DataFrame, years: YearPair) -> DataFrame:
    """Add the flags used by the rules, derived from a bill's feed and keywords in its reference numbers.

    A keyword flag is null when its source column is null, so neither the flag nor its negation matches.
    A balance-due bill supplements an earlier one; current-year stock-transfer feeds mark it in the
    carrier code, and all other feeds in the PRO number.
    """
    uses_scac_marker = is_from_feeds(years, family=STOCK_TRANSFER, year=years.current)
    flags = alias_columns(
        is_invoice=is_from_feeds(years, kind=INVOICE),
        is_edi=is_from_feeds(years, kind=EDI),
        is_open_accrual=is_open_accrual(years),
        is_current=is_from_feeds(years, year=years.current),
        says_return=mentions("po_number", "RTN"),
        says_yard=mentions("po_number", "yard"),
        says_shuttle=mentions("po_number", "shuttle"),
        says_overflow=mentions("po_number", "Overflow"),
        says_cancelled=mentions("bol", "Cancelled"),
        says_balance_due=mentions(
            when(uses_scac_marker, col("scac")).otherwise(col("pro_number")), "BD"
        ),
    )
    return bills.select("*", expand_struct_once(struct(*flags)))


def stock_transfer_rules() -> dict[str, Column]:
    """Return the expense and trailer flag expressions for stock-transfer bills. Requires ``with_rule_flags``.

    Each feed kind has its own criteria for transfers, yard moves and returned trailers.
    A balance-due bill counts as an expense, but generally not as an additional trailer.
    """
    has_return_keyword = col("says_return")
    has_yard_keyword = col("says_yard")
    has_shuttle_keyword = col("says_shuttle")
    is_edi = col("is_edi")
    is_accrual = col("is_open_accrual")
    is_current = col("is_current")
    account = col("gl_account_match")
    is_transfer_invoice = col("is_invoice") & (account == "Transfer")
    is_original_bill = ~col("says_balance_due")

    is_transfer = (
        (
            is_transfer_invoice
            & ~(has_return_keyword | has_yard_keyword | has_shuttle_keyword)
        )
        | (is_edi & (account == "Transfer") & (col("carrier_mode") != "Small Package"))
        | (is_accrual & ~(has_return_keyword | has_yard_keyword))
    )
    is_yard_move = (
        (is_transfer_invoice & (has_yard_keyword | has_shuttle_keyword))
        | (is_edi & (account == "Shuttle") & ~col("scac").isin(*NON_YARD_CARRIERS))
        | (is_accrual & has_yard_keyword & ~has_return_keyword)
    )
    is_return = (is_transfer_invoice & has_return_keyword) | (
        is_accrual & has_return_keyword & ~has_yard_keyword
    )
    transfer_conditions = {
        unit: (col("bu") == unit) & is_transfer for unit in BUSINESS_UNITS
    }
    expense_rules = {
        f"{unit} TRANSFER": condition for unit, condition in transfer_conditions.items()
    }
    expense_rules |= {"Yard/ Shuttle Moves": is_yard_move, "Return Trailer": is_return}
    counts_as_transfer_trailer = is_accrual | is_original_bill
    counts_as_other_trailer = is_current | is_original_bill
    return {
        "sto_expense": first_matching_label(expense_rules),
        **{
            f"{unit.lower()}_transfer_trl": to_indicator(
                condition & counts_as_transfer_trailer
            )
            for unit, condition in transfer_conditions.items()
        },
        "yard_shuttle_moves_trl": to_indicator(is_yard_move & counts_as_other_trailer),
        "return_trl": to_indicator(is_return & counts_as_other_trailer),
    }


def linehaul_rules(years: YearPair) -> dict[str, Column]:
    """Return the expense and trailer flag expressions for line-haul bills. Requires ``with_rule_flags``.

    The two invoice feeds overlap at the year boundary, so a bill is an expense only on its feed's side
    of that boundary. Trailers are classified by type for the current year only.
    """
    has_overflow_keyword = col("says_overflow")
    has_return_keyword = col("says_return")
    is_accrual = col("is_open_accrual")
    is_current = col("is_current")

    is_trailer = (
        (col("is_invoice") | is_accrual)
        & isnotnull("po_number")
        & ~col("says_cancelled")
    )
    is_in_feed_year = is_accrual | (is_current == (col("ship_year") != years.base))
    is_counted_by_type = is_trailer & (
        is_accrual | (is_current & ~col("says_balance_due"))
    )
    expense_category = first_matching_label(
        {"Overflow": has_overflow_keyword, "Return": has_return_keyword},
        default="Contract",
    )
    return {
        "lh_expense": when(is_trailer & is_in_feed_year, expense_category),
        "contract_trl": to_indicator(
            is_counted_by_type & ~has_overflow_keyword & ~has_return_keyword
        ),
        "overflow_trl": to_indicator(
            is_counted_by_type & has_overflow_keyword & is_in_feed_year
        ),
        "return_trl": to_indicator(is_counted_by_type & has_return_keyword),
        "lh_trl": to_indicator(is_trailer),
    }


def classify_bills(bills: DataFrame, years: YearPair) -> DataFrame:
    """Add each family's rule columns (null for the other family), and ``mode_group`` for bills with an expense."""
    is_transfer = is_from_feeds(years, family=STOCK_TRANSFER)
    is_linehaul = is_from_feeds(years, family=LINE_HAUL)
    transfer_columns = stock_transfer_rules()
    linehaul_columns = linehaul_rules(years)
    rule_columns = {
        name: when(is_transfer, transfer_columns.get(name)).when(
            is_linehaul, linehaul_columns.get(name)
        )
        for name in transfer_columns | linehaul_columns
    }
    expense_struct = struct(
        *(rule_columns.pop(name).alias(name) for name in ("sto_expense", "lh_expense"))
    )
    has_expense = {
        STOCK_TRANSFER: isnotnull("sto_expense"),
        LINE_HAUL: isnotnull("lh_expense"),
    }
    return (
        with_rule_flags(bills, years)
        .select(
            *bills.columns,
            expand_struct_once(expense_struct),
            *alias_columns(**rule_columns),
        )
        .withColumns(
            {
                "sto_trl": to_indicator(has_expense[STOCK_TRANSFER]),
                "mode_group": first_matching_label(has_expense),
            }
        )
    )


def apply_expense_rules(
    bills: DataFrame, family: str, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Apply a feed family's rules to all of its staged bills, regardless of eligibility."""
    rules = (
        stock_transfer_rules() if family == STOCK_TRANSFER else linehaul_rules(years)
    )
    flagged_bills = with_rule_flags(
        bills.where(is_from_feeds(years, family=family)), years
    )
    return flagged_bills.select(
        "feed", "bol", "po_number", "bu", "settlement_total", *alias_columns(**rules)
    )
