"""Data quality checks on load dates and addresses, reporting each violation with its load owner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.rules import all_matching_labels, any_of, is_false_or_null
from laneledger.functions.text import regex_full_match
from laneledger.operators.addresses import ENDPOINT_ROLES, has_valid_coordinates
from laneledger.operators.joins import left_join_all, look_up
from laneledger.operators.loads import TARGET_WINDOW_COLUMNS
from laneledger.sources.schemas import LOAD_ID

ZIP_CODE_PATTERN = "[0-9]{5}(?:-[0-9]{4})?"


def date_compliance(headers: DataFrame, milestones: DataFrame) -> DataFrame:
    """Validate planned and reported times, returning one row per load and violated rule."""

    def is_before(left_column: str, right_column: str) -> Column:
        return col(left_column) < col(right_column)

    rules = {
        "unreadable_time": any_of(
            map(isnull, ("shipment_created_date", *TARGET_WINDOW_COLUMNS))
        ),
        "outside_calendar": isnotnull("report_dt") & isnull("fiscal_year"),
        "pickup_window_reversed": is_before("pickup_latest", "pickup_earliest"),
        "drop_window_reversed": is_before("drop_latest", "drop_earliest"),
        "drop_before_pickup": is_before("drop_latest", "pickup_earliest"),
        "delivered_before_shipped": is_before("actual_delivery", "actual_shipped"),
        "delivery_unreported": (col("master_bol_status") == "Delivered")
        & isnull("actual_delivery"),
    }
    violated_rule = explode(all_matching_labels(rules)).alias("rule_name")
    return left_join_all(headers, milestones).select(
        LOAD_ID, violated_rule, "load_owner"
    )


def location_compliance(
    loads: DataFrame, endpoints: DataFrame, state_regions: DataFrame
) -> DataFrame:
    """Validate addresses, returning one row per load, side and violated rule. Exact duplicates are not violations."""

    def any_fails(condition: Column) -> Column:
        return bool_or(is_false_or_null(condition))

    rules = {
        "ambiguous": count("*") > 1,
        "unknown_state": any_fails(col("state_is_listed")),
        "bad_zip": any_fails(regex_full_match("zip", ZIP_CODE_PATTERN)),
        "bad_position": any_fails(has_valid_coordinates()),
    }
    states = state_regions.select(
        *alias_columns(state="state_code", state_is_listed=lit(True))
    )
    validation_results = (
        look_up(endpoints.distinct(), states, "state")
        .groupBy(LOAD_ID, "side")
        .agg(all_matching_labels(rules).alias("broken"))
    )
    expected_sides = loads.select(
        LOAD_ID, explode(lit(list(ENDPOINT_ROLES.values()))).alias("side"), "load_owner"
    )
    violated_rule = explode(coalesce("broken", lit(["missing"]))).alias("rule_name")
    return expected_sides.join(validation_results, [LOAD_ID, "side"], "left").select(
        LOAD_ID, "side", violated_rule, "load_owner"
    )
