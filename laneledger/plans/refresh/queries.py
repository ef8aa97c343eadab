"""Two scheduled jobs that write each stage's output and can resume after an interruption.

Each output is stamped with a fingerprint of the run's input files and parameters. Outputs with a matching
fingerprint are skipped, so a restart runs only the remaining stages, while changed inputs or parameters trigger a rebuild.
To force a rebuild from unchanged input, e.g. after a business rule change, pass a new ``run_id``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import grand_total
from laneledger.functions.rules import any_of
from laneledger.operators import activity, lanes, master, mix, reports, waterfall
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.plans.costing.queries import (
    DEFAULT_AS_OF,
    COSTING_SOURCES,
    DEFAULT_RATE_CAP,
    build_lane_bills,
    build_weekly_facts,
)
from laneledger.plans.reports.settings import ReportSettings
from laneledger.session import run_concurrently, materialize
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables, compute_input_fingerprint


def _spend_columns(years: YearPair) -> dict[str, list[str]]:
    """Map each costing output to the columns summed for its spend control total."""
    return {
        "sto_activity": ["settlement_total"],
        "linehaul_activity": ["settlement_total"],
        "interfacility_weekly": ["total_spend"],
        "lane_cost_waterfall": years.names("cost"),
        "lane_mix_waterfall": years.names("cost"),
        "golive_period_summary": years.names("golive_cost", "nongolive_cost"),
    }


def _publish_stale_outputs(
    store: Store, fingerprint: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Concurrently publish outputs that do not match ``fingerprint``, and return all outputs as read from the store."""
    outputs = run_concurrently(
        store.spark,
        lambda name: store.publish_once(name, builders[name], stamp=fingerprint),
        builders,
    )
    return dict(zip(builders, outputs))


def _build_control_totals_row(name: str, df: DataFrame, **metrics: Column) -> DataFrame:
    return df.agg(
        *alias_columns(output_name=lit(name), row_count=count("*"), **metrics)
    )


def _publish_reports(
    store: Store, fingerprint: str, master_df: DataFrame, settings: ReportSettings
) -> dict[str, DataFrame]:
    """Publish the reports that scan the master directly, since each needs a large share of its rows."""
    return _publish_stale_outputs(
        store,
        fingerprint,
        top_lanes=lambda: reports.top_lanes(
            master_df, settings.fiscal_year, settings.lane_count
        ),
        carrier_performance=lambda: reports.carrier_performance(
            master_df, settings.calendar_year
        ),
        monthly_spend=lambda: reports.monthly_spend(master_df, settings.calendar_year),
        spot_usage=lambda: reports.spot_usage(master_df, settings.spot_since),
        direction_extract=lambda: reports.direction_extract(
            master_df, settings.directions
        ),
        master_freshness=lambda: reports.master_freshness(master_df),
    )


def _split_search_and_count_rows(
    master_df: DataFrame, search_filters: list[Column], count_filters: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows for the searches and the count reports from a single scan.

    Rows matching only a count filter have their unused columns set to null, so broad count filters stay cheap to materialize.
    """
    is_search_match = col("is_found")
    filtered_df = master_df.withColumn("is_found", any_of(search_filters)).where(
        is_search_match | any_of(count_filters)
    )
    detail_columns = {
        name: when(is_search_match, col(name))
        for name in master_df.columns
        if name not in reports.SHIPPED_COLUMNS
    }
    materialized_df = materialize(filtered_df.withColumns(detail_columns))
    return materialized_df.where(is_search_match).drop(
        "is_found"
    ), materialized_df.select(*reports.SHIPPED_COLUMNS)


def _publish_searches(
    store: Store, fingerprint: str, master_df: DataFrame, settings: ReportSettings
) -> dict[str, DataFrame]:
    """Publish the outputs with selective filters, sharing one scan of the master if several are stale."""
    search_filters = {
        "dc_pair_extract": reports.has_plant_pair(
            settings.fiscal_year, settings.plant_pair_prefix
        ),
        "bol_number_search": any_of(
            reports.bol_number_conditions(
                settings.bol_pattern, settings.bol_wildcards
            ).values()
        ),
        "reference_search": reports.any_column_contains(
            reports.REFERENCE_NUMBER_COLUMNS, settings.reference_fragment
        ),
        "load_lookup": reports.matches_load_id(settings.load_id),
    }
    count_filters = {
        "origin_monthly_shipments": reports.is_shipped_from(settings.origin_cities),
        "linehaul_yearly_shipments": reports.is_shipped_linehaul(
            settings.linehaul_mode
        ),
    }
    pending_search_filters, pending_count_filters = (
        [
            predicate
            for name, predicate in filters.items()
            if store.table(name).stamp() != fingerprint
        ]
        for filters in (search_filters, count_filters)
    )
    use_shared_scan = len(pending_search_filters) + len(pending_count_filters) > 1
    search_df, count_df = (
        _split_search_and_count_rows(
            master_df, pending_search_filters, pending_count_filters
        )
        if use_shared_scan
        else (master_df, master_df)
    )
    return _publish_stale_outputs(
        store,
        fingerprint,
        dc_pair_extract=lambda: reports.dc_pair_extract(
            search_df, settings.fiscal_year, settings.plant_pair_prefix
        ),
        bol_number_search=lambda: reports.bol_number_search(
            search_df, settings.bol_pattern, settings.bol_wildcards
        ),
        reference_search=lambda: reports.fragment_search(
            search_df, reports.REFERENCE_NUMBER_COLUMNS, settings.reference_fragment
        ),
        load_lookup=lambda: reports.load_lookup(search_df, settings.load_id),
        origin_monthly_shipments=lambda: reports.origin_monthly_shipments(
            count_df, settings.origin_cities
        ),
        linehaul_yearly_shipments=lambda: reports.linehaul_yearly_shipments(
            count_df, settings.linehaul_mode
        ),
    )


def shipment_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str = "",
    **settings,
) -> DataFrame:
    """Publish the shipment master and all standard reports derived from it, and return their row counts.

    Additional keyword arguments are passed to ``ReportSettings``.
    """
    report_settings = ReportSettings(**settings)
    tables = Tables.in_folder(spark, data_dir).require(*master.MASTER_SOURCES)
    input_fingerprint = (
        f"{compute_input_fingerprint(spark, data_dir, master.MASTER_SOURCES)} {run_id}"
    )
    store = Store(spark, output_dir)

    master_df = store.publish_once(
        "shipment_master",
        lambda: master.shipment_master(tables),
        stamp=input_fingerprint,
    )
    report_fingerprint = f"{input_fingerprint} {report_settings}"
    outputs = _publish_reports(
        store, report_fingerprint, master_df, report_settings
    ) | _publish_searches(store, report_fingerprint, master_df, report_settings)
    # Reuse the freshness report's row count to avoid counting the master again.
    master_count_df = outputs["master_freshness"].select(
        *alias_columns(output_name=lit("shipment_master"), row_count="master_rows")
    )
    return reduce(
        DataFrame.union,
        (_build_control_totals_row(name, outputs[name]) for name in outputs),
        master_count_df,
    )


def interfacility_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
    rate_cap: float = DEFAULT_RATE_CAP,
    run_id: str = "",
) -> DataFrame:
    """Run lane costing from staged bills to the waterfalls and summary, and return control totals."""
    tables = Tables.in_folder(spark, data_dir).require(*COSTING_SOURCES)
    input_fingerprint = f"{compute_input_fingerprint(spark, data_dir, COSTING_SOURCES)} {years} {run_id}"
    as_of_fingerprint = f"{input_fingerprint} as of {as_of}"
    store = Store(spark, output_dir)

    lane_bills = build_lane_bills(tables, years)
    thresholds = waterfall.ConfidenceThresholds(rate_cap=rate_cap)
    outputs = _publish_stale_outputs(
        store,
        input_fingerprint,
        sto_activity=lambda: activity.sto_activity(lane_bills),
        linehaul_activity=lambda: activity.linehaul_activity(lane_bills),
    )
    expenses = activity.expenses(outputs["linehaul_activity"], outputs["sto_activity"])
    outputs |= _publish_stale_outputs(
        store,
        as_of_fingerprint,
        interfacility_weekly=lambda: build_weekly_facts(tables, expenses, as_of),
    )
    weekly_facts = outputs["interfacility_weekly"]
    cost_volume = lanes.cost_volume_match(
        lanes.lane_period_volume(weekly_facts, years),
        lanes.lane_period_costs(expenses, years),
    )
    pivoted_df = waterfall.pivot_years(cost_volume, years)
    outputs |= _publish_stale_outputs(
        store,
        f"{as_of_fingerprint} {thresholds}",
        lane_cost_waterfall=lambda: waterfall.lane_cost_waterfall(
            pivoted_df, years, thresholds
        ),
        lane_mix_waterfall=lambda: mix.lane_mix_waterfall(
            mix.lane_mix(weekly_facts, years), years, thresholds
        ),
    )
    mix_effects = outputs["lane_mix_waterfall"]
    summary = mix.golive_period_summary(mix_effects, years=years)
    outputs |= _publish_stale_outputs(
        store,
        f"{as_of_fingerprint} {thresholds}",
        golive_period_summary=lambda: summary,
    )

    control_totals = [
        _build_control_totals_row(
            name,
            outputs[name],
            spend=sum(map(grand_total, spend_columns)).cast("double"),
        )
        for name, spend_columns in _spend_columns(years).items()
    ]
    return reduce(DataFrame.union, control_totals)
