"""Model-based estimates: expected freight rates, late delivery risk, trailer forecasts, pickup zones and rollout effects."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.models import forecast, loads, rollouts, zones
from laneledger.operators.addresses import load_endpoints
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.operators.facts import booking, cost, build_load_facts, milestones
from laneledger.plans.costing.queries import (
    DEFAULT_AS_OF,
    COSTING_SOURCES,
    build_lane_bills,
    build_weekly_facts,
    weekly_lane_costs,
)
from laneledger.sources.tables import Source, open_tables

# Default cutoff: loads reported before this date form the training set.
TRAINING_CUTOFF = "2025-08-01"


def freight_rate_model(
    spark: SparkSession, source: Source, *, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on invoiced loads before ``cutoff`` and compare later loads' actual and predicted costs to find overcharges."""
    return loads.predict_freight_rates(
        build_load_facts(open_tables(spark, source), cost, booking), cutoff
    )


def late_delivery_model(
    spark: SparkSession, source: Source, *, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on loads before ``cutoff`` and predict each later load's probability of missing its delivery appointment."""
    return loads.predict_late_deliveries(
        build_load_facts(open_tables(spark, source), milestones, booking), cutoff
    )


def lane_trailer_forecast(
    spark: SparkSession,
    source: Source,
    *,
    fiscal_year: int = 2025,
    last_known_week: int = 39
) -> DataFrame:
    """Return forecast and actual weekly trailer counts per regular lane for the quarter after ``last_known_week``."""
    return forecast.forecast_lane_trailers(
        weekly_lane_costs(spark, source), fiscal_year, last_known_week
    )


def pickup_zone_clusters(
    spark: SparkSession, source: Source, *, zone_count: int = 12
) -> DataFrame:
    """Cluster vendor pickup points into zones whose centroids are candidate consolidation sites."""
    points = zones.get_pickup_points(
        load_endpoints(open_tables(spark, source).load_addresses)
    )
    return zones.cluster_points(points, zone_count)


def rollout_benefits(
    spark: SparkSession, source: Source, *, years: YearPair = DEFAULT_YEARS
) -> DataFrame:
    """Estimate each trailer-fill initiative's effect on fill and cost per trailer, controlling for lane, week and other initiatives."""
    tables = open_tables(spark, source).require(*COSTING_SOURCES)
    weekly_facts = build_weekly_facts(
        tables, build_lane_bills(tables, years), DEFAULT_AS_OF
    )
    return rollouts.rollout_benefits(
        weekly_facts, tables.lane_rollouts, tables.fiscal_days
    )
