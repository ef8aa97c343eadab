"""Freight spend breakdowns and savings opportunities from load facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero, ratio
from laneledger.functions.rules import first_matching_label
from laneledger.functions.times import to_utc_date
from laneledger.operators.addresses import with_region
from laneledger.operators.facts import CHARGE_COLUMNS

TRAILER_CAPACITY_LB = 44_000


def spot_premium(facts: DataFrame) -> DataFrame:
    """Compare spot and contract cost per truckload mile for each state lane and fiscal year with spot loads."""

    def cost_per_mile(condition: Column) -> Column:
        amount, miles = (
            F.sum(when(condition, col(name)))
            for name in ("total_invoice_amount", "distance_miles")
        )
        return ratio(amount, miles)

    group_keys = ["origin_state", "dest_state", "fiscal_year"]
    is_spot = col("is_spot")
    return (
        facts.where(
            (col("carrier_mode") == "Truckload")
            & (col("distance_miles") > 0)
            & (col("total_invoice_amount") > 0)
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                spot_loads=count_if(is_spot),
                contract_loads=count_if(~is_spot),
                spot_rate=cost_per_mile(is_spot),
                contract_rate=cost_per_mile(~is_spot),
            )
        )
        .where(col("spot_loads") > 0)
        .withColumn("rate_ratio", ratio("spot_rate", "contract_rate"))
    )


def regional_spend_rollup(facts: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Roll up loads and spend per fiscal year at three grains: destination region, division and company."""
    amounts = {
        "total_spend": "total_invoice_amount",
        **{charge: charge for charge in CHARGE_COLUMNS},
    }
    year = "fiscal_year"
    division = "rp_div"
    region = "rp_region"
    region_totals = (
        with_region(facts.where(col(year).isNotNull()), state_regions, "dest_state")
        .groupBy(year, division, region)
        .agg(
            *alias_columns(
                load_count=count("*"), yard_pull_loads=count_if("yard_pull_charge")
            ),
            *(
                coalesce_zero(F.sum(source)).alias(name)
                for name, source in amounts.items()
            ),
        )
    )
    # Roll up from the region totals so each load is aggregated once rather than once per grouping set.
    measures = ["load_count", "yard_pull_loads", *amounts]
    grain = first_matching_label(
        {"company": isnull(division), "division": isnull(region)}, default="region"
    )
    return (
        region_totals.groupingSets(
            [[year, division, region], [year, division], [year]], year, division, region
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(year, grain.alias("grain"), division, region, *measures)
    )


def coload_candidates(
    facts: DataFrame, capacity_lb: float = TRAILER_CAPACITY_LB
) -> DataFrame:
    """Find LTL loads with the same origin, destination and ship date that would have fit in fewer trailers."""
    group_keys = ["origin_location_code", "dest_location_code", "ship_date"]
    # Round first so floating-point error in the sum cannot add an extra trailer.
    trailers_needed = greatest(ceil(F.round("total_weight", 6) / capacity_lb), lit(1))
    return (
        facts.where((col("carrier_mode") == "LTL") & (col("total_weight") > 0))
        .withColumn("ship_date", to_utc_date("actual_shipped"))
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                load_count=count("*"),
                carrier_count=count_distinct("scac"),
                total_weight=F.sum("total_weight"),
                total_spend=coalesce_zero(F.sum("total_invoice_amount")),
            )
        )
        .withColumn("trailers_needed", trailers_needed)
        .where(col("trailers_needed") < col("load_count"))
    )
