"""Minimum covariance determinant estimates for any number of groups, in built-in functions alone.

The estimate is the mean and covariance of that share of a group's points whose covariance has the least
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): take the points nearest to
the current estimate and estimate again. A step is one pass over all points, which are summed up per narrow band
of distance as they are read; so a group of any size is a few hundred rows by the time it is shuffled.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    min_by,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from laneledger.operators.joins import look_up
from laneledger.session import materialize

BINS_PER_LOG_UNIT = 32


def chi_square_cdf(value: float, degrees: int) -> float:
    """The probability that a chi-square variable is at most ``value``."""
    shape, half = degrees / 2, value / 2
    terms = range(int(2 * half) + 100) if half > 0 else ()
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of a row's ``point`` from its ``centre`` under its ``precision``."""
    offsets = [f"(point[{i}] - centre[{i}])" for i in range(size)]
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(size)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(size), 2))


def _moment_aggregates(size: int) -> dict[str, Column]:
    """The aggregates that means and covariances follow from."""
    firsts = {f"mean_{i}": expr(f"avg(point[{i}])") for i in range(size)}
    return firsts | {
        f"mean_{i}_{j}": expr(f"avg(point[{i}] * point[{j}])")
        for i, j in _upper_triangle_indices(size)
    }


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The inverse (``precision``) and ``log_det`` of a positive definite matrix, by Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        old = state["precision"]
        pivot = old[k][k]

        def cell(i: Column, j: Column) -> Column:
            in_pivot_row = when(j == k, 1.0).otherwise(old[k][j]) / pivot
            elsewhere = (
                when(j == k, 0.0).otherwise(old[i][j]) - old[i][k] * in_pivot_row
            )
            return when(i == k, in_pivot_row).otherwise(elsewhere)

        new = transform(old, lambda row, i: transform(row, lambda _, j: cell(i, j)))
        return struct(
            new.alias("precision"), (state["log_det"] + log(pivot)).alias("log_det")
        )

    start = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), start, eliminate)


def _build_estimate(
    centre: str, inflation: float, least_spreads: Sequence[float]
) -> Column:
    """``centre`` from the columns of that name, and the ``inverted`` covariance from the ``_moments``."""
    axes = range(len(least_spreads))

    def covariance(i: int, j: int) -> str:
        ridge = least_spreads[i] ** 2 if i == j else 0
        return f"{inflation:e} * (mean_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j}) + {ridge:e}"

    matrix = array(
        *(expr(f"array({', '.join(covariance(i, j) for j in axes)})") for i in axes)
    )
    middle = array(*(f"{centre}_{i}" for i in axes))
    return struct(
        middle.alias("centre"), _invert_matrix(matrix, len(axes)).alias("inverted")
    )


def _compute_initial_estimates(
    points: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Two first estimates per group: a small ball around the medians, and the plain mean and covariance."""
    # Rounding bounds the values that an exact median has to keep count of.
    medians = {
        f"median_{i}": median(rint(col("point")[i] / spread)) * spread
        for i, spread in enumerate(least_spreads)
    }
    summaries = (
        column.alias(name)
        for name, column in (_moment_aggregates(len(least_spreads)) | medians).items()
    )
    starts = array(
        _build_estimate("median", 0, least_spreads),
        _build_estimate("mean", 1, least_spreads),
    )
    return (
        points.groupBy("group")
        .agg(*summaries)
        .select("group", posexplode(starts).alias("start", "estimate"))
        .select(
            "group",
            "start",
            "estimate.centre",
            "estimate.inverted.precision",
            lit(math.inf).alias("log_det"),
        )
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, size: int, support: float, estimate: Column
) -> DataFrame:
    """One step for every group and start. The band in which the support runs out counts in part."""
    moments = _moment_aggregates(size)
    band = floor(log1p(squared_mahalanobis_distance(size)) * BINS_PER_LOG_UNIT).alias(
        "band"
    )
    bands = (
        look_up(points, estimates, "group", "inner")
        .groupBy("group", "start", "log_det", band)
        .agg(
            count("*").alias("points"),
            *(column.alias(name) for name, column in moments.items()),
        )
    )
    own = Window.partitionBy("group", "start")
    nearer = F.sum("points").over(own.orderBy("band")) - col("points")
    weight = least(ceil(support * F.sum("points").over(own)) - nearer, "points")
    return (
        bands.withColumn("weight", weight)
        .where(col("weight") > 0)
        .groupBy("group", "start", col("log_det").alias("earlier_log_det"))
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight)").alias(name)
                for name in moments
            )
        )
        .withColumn("estimate", estimate)
        .select(
            "group",
            "start",
            "estimate.centre",
            "estimate.inverted.*",
            "earlier_log_det",
        )
    )


def minimum_covariance_determinant(
    points: DataFrame,
    least_spreads: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 100,
) -> DataFrame:
    """The ``centre`` and ``precision`` (inverse covariance) of each ``group``'s ``point`` arrays.

    Neither column may hold a null, and ``points`` is read many times. The squares of ``least_spreads`` are added
    to the covariance's diagonal (Boudt et al., 2020), so the estimate exists for a group of one, a constant
    statistic, or a group of copies. Steps end when no log determinant falls by more than ``tolerance``. That
    takes a handful; if ``max_steps`` are not enough, the call fails and names a group.
    """
    size = len(least_spreads)
    # The nearest points of a normal distribution understate its covariance by a known factor.
    inflation = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    estimate = _build_estimate("mean", inflation, least_spreads)
    estimates = materialize(_compute_initial_estimates(points, least_spreads))
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(points, estimates, size, support, estimate)
        )
        unsettled = (
            estimates.where(col("earlier_log_det") - col("log_det") > tolerance)
            .select("group")
            .first()
        )
        if unsettled is None:
            break
    else:
        raise RuntimeError(
            f"The estimate for the group {unsettled.group} has not converged in {max_steps} steps"
        )
    best = min_by(struct("centre", "precision"), struct("log_det", "start"))
    return materialize(
        estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )
