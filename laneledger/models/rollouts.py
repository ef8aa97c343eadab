"""Estimate the effects of the three trailer-utilisation measures, controlling for lane, week and the other measures.

The model is a least-squares regression with lane and week fixed effects. There may be millions of lanes, so lane
effects are absorbed by demeaning within each lane, which gives the same estimates (Frisch and Waugh, 1933). This
leaves one coefficient per calendar week and per measure, and only the cross-products are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, struct, when

from laneledger.functions.columns import alias_columns
from laneledger.functions.numbers import coalesce_zero, ratio
from laneledger.operators.calendar import with_week_start
from laneledger.operators.joins import look_up
from laneledger.operators.lanes import LANE_WEEK_KEYS, get_lane_go_live_dates
from laneledger.session import checkpoint

MEASURES = ("dly_sto", "coload", "route_sort")
METRICS = {"cube_per_trailer": "total_cube", "cost_per_trailer": "total_spend"}

RESULT_SCHEMA = pa.schema(
    {
        "measure": pa.string(),
        "metric": pa.string(),
        "live_lanes": pa.int64(),
        "live_trailers": pa.int64(),
        "effect": pa.float64(),
    }
)


def build_lane_week_panel(
    weekly: DataFrame, lane_rollouts: DataFrame, fiscal_days: DataFrame
) -> DataFrame:
    """Return the lane-weeks with a known lane and positive trailers and cube, with metrics and per-measure live flags."""
    go_live_dates = (
        F.min(f"{measure}_act_go_live_dt").alias(measure) for measure in MEASURES
    )
    active_weeks = weekly.where(
        isnotnull("ship_lane") & (col("total_trailers") > 0) & (col("total_cube") > 0)
    )
    return (
        active_weeks.select(*LANE_WEEK_KEYS, "total_trailers", *METRICS.values())
        .distinct()
        .transform(with_week_start, fiscal_days)
        .transform(
            look_up,
            get_lane_go_live_dates(lane_rollouts)
            .groupBy("ship_lane")
            .agg(*go_live_dates),
            "ship_lane",
        )
        .select(
            "ship_lane",
            "year_week",
            "total_trailers",
            *(
                (col("week_start") >= col(measure)).eqNullSafe(True).alias(measure)
                for measure in MEASURES
            ),
            *(
                ratio(total_column, "total_trailers").alias(metric)
                for metric, total_column in METRICS.items()
            ),
        )
    )


def _within_lane_cross_products(panel: DataFrame) -> np.ndarray:
    """Return lane-demeaned cross-product matrices of weeks, ``MEASURES`` and ``METRICS``: trailer-weighted and unweighted."""
    weeks = np.sort(panel.select("year_week").distinct().toArrow()[0].to_numpy())
    variables = [*MEASURES, *METRICS]
    size = len(weeks) + len(variables)

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cross_products = np.zeros((2, size, size))
        for lane in (lane.values for batch in batches for lane in batch["weeks"]):
            year_week, trailers, *values = (
                column.to_numpy(zero_copy_only=False) for column in lane.flatten()
            )
            week_indices, inverse_indices = np.unique(
                np.searchsorted(weeks, year_week), return_inverse=True
            )
            design = np.column_stack(
                [np.eye(len(week_indices))[inverse_indices], *values]
            )
            matrix_indices = np.append(week_indices, np.arange(len(weeks), size))
            for matrix, weights in zip(cross_products, (trailers, np.ones(len(lane)))):
                demeaned = design - np.average(design, axis=0, weights=weights)
                matrix[np.ix_(matrix_indices, matrix_indices)] += (
                    demeaned.T * weights
                ) @ demeaned
        flat_indices = np.flatnonzero(cross_products)
        yield pa.record_batch(
            {"cell": flat_indices, "product": cross_products.ravel()[flat_indices]}
        )

    # The collected lists are bounded: a lane has at most one row per calendar week.
    lanes = panel.groupBy("ship_lane").agg(
        collect_list(struct("year_week", "total_trailers", *variables))
    )
    sums = (
        lanes.toDF("lane", "weeks")
        .mapInArrow(sum_cross_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_indices, totals = (column.to_numpy() for column in sums.toArrow())
    return (
        np.bincount(flat_indices, totals, 2 * size * size)
        .astype(float)
        .reshape(2, size, size)
    )


def _solve_effects(weighted: np.ndarray, unweighted: np.ndarray) -> np.ndarray:
    """Solve the normal equations for the effects by measure and metric, returning NaN where not identifiable.

    Collinearity does not depend on the weights, so the null space is computed from the unweighted matrix, where
    zero and nonzero eigenvalues stay well separated.
    """
    num_coefs = len(weighted) - len(METRICS)
    eigenvalues, eigenvectors = np.linalg.eigh(unweighted[:num_coefs, :num_coefs])
    in_null_space = eigenvalues < 1e-8 + 1e-12 * eigenvalues.max()
    basis = eigenvectors[:, ~in_null_space]
    xtwx = basis.T @ weighted[:num_coefs, :num_coefs] @ basis
    xtwy = basis.T @ weighted[:num_coefs, num_coefs:]
    coefs = basis @ np.linalg.solve(xtwx, xtwy)
    coefs[np.linalg.norm(eigenvectors[:, in_null_space], axis=1) > 1e-5] = np.nan
    return coefs[-len(MEASURES) :]


def rollout_benefits(
    weekly: DataFrame, lane_rollouts: DataFrame, fiscal_days: DataFrame
) -> DataFrame:
    """Return one row per measure and metric with the per-trailer ``effect`` and its total over trailers in live weeks.

    A measure is live from the first week that starts on or after a lane's earliest go-live. Weeks are weighted by
    trailer count. The effect is null if the measure is collinear with the fixed effects or another measure, for
    example when it is not live on any lane or went live on all lanes at once.
    """
    panel = checkpoint(build_lane_week_panel(weekly, lane_rollouts, fiscal_days))
    effects = _solve_effects(*_within_lane_cross_products(panel))
    live_sums = (
        F.sum(when(col(measure), col("total_trailers"))).alias(measure)
        for measure in MEASURES
    )
    coverage_aggs = (
        struct(
            *alias_columns(
                live_lanes=count(name), live_trailers=coalesce_zero(F.sum(name))
            )
        )
        for name in MEASURES
    )
    results = [
        {
            "measure": measure,
            "metric": metric,
            **coverage.asDict(),
            "effect": None if np.isnan(effect) else effect,
        }
        for measure, coverage, metric_effects in zip(
            MEASURES,
            panel.groupBy("ship_lane").agg(*live_sums).agg(*coverage_aggs).first(),
            effects,
        )
        for metric, effect in zip(METRICS, metric_effects)
    ]
    estimates = weekly.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, RESULT_SCHEMA)
    )
    return estimates.withColumn("total_effect", col("effect") * col("live_trailers"))
