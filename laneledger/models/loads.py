"""Predict a load's freight cost and late-delivery probability from features known at booking time.

Both models train on loads reported before a cutoff date and score loads on or after it. Each is a
regression on up to about twenty features, followed by a per-carrier adjustment computed as an aggregate. This
scales to any number of carriers: the adjustment is shrunk toward zero for rare ones and is zero for unseen ones.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    radians,
    sin,
    trim,
    when,
)

from laneledger.functions.columns import ColumnOrName, as_column, alias_columns
from laneledger.functions.numbers import coalesce_zero
from laneledger.functions.rules import first_matching_label, to_indicator
from laneledger.functions.text import ascii_upper
from laneledger.functions.times import date_literal
from laneledger.operators.joins import skew_join_aggregate
from laneledger.session import checkpoint
from laneledger.sources.schemas import LOAD_ID

MODES = ("TRUCKLOAD", "INTERMODAL", "LTL", "SMALL PACKAGE")

# Maximum parcel and LTL weights, used to infer the mode when it is missing or unrecognised.
PARCEL_LIMIT_LB, LTL_LIMIT_LB = 300, 15_000

# Scaling factors for the distance and weight features, roughly those of a typical truckload.
USUAL_MILES, USUAL_POUNDS = 1_000, 40_000

# Cauchy scale for each reweighting iteration: the relative error at which an invoice's sample weight is halved.
TOLERANCES = (2.0, 1.0, 0.5, 0.25)

# Strength of the prior that shrinks each carrier's adjustment toward zero, as a pseudo-count of average loads.
CARRIER_PRIOR_LOADS = 12


def _valid_quantity_or_zero(quantity: ColumnOrName) -> Column:
    """Return the quantity, or 0 if it is null, negative, or too large to square safely."""
    quantity = as_column(quantity)
    return when(quantity.between(0, 1e50), quantity).otherwise(0.0)


def _train_test_split(
    facts: DataFrame, cutoff: str | date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split loads into train (before the cutoff) and test sets, keeping only booking-time columns and ``label``."""
    stated_mode = ascii_upper(trim("carrier_mode"))
    weight_lb = col("total_weight")
    mode_rules = {
        "SMALL PACKAGE": weight_lb <= PARCEL_LIMIT_LB,
        "LTL": weight_lb <= LTL_LIMIT_LB,
    }
    model_columns = alias_columns(
        carrier=coalesce("scac", lit("")),
        mode=when(stated_mode.isin(*MODES), stated_mode).otherwise(
            first_matching_label(mode_rules, "TRUCKLOAD")
        ),
        distance=_valid_quantity_or_zero("distance_miles") / USUAL_MILES,
        weight=_valid_quantity_or_zero(weight_lb) / USUAL_POUNDS,
        label=label,
    )
    bookings = checkpoint(facts.select(LOAD_ID, "report_dt", "is_spot", *model_columns))
    is_train = col("report_dt") < date_literal(cutoff)
    return bookings.where(is_train), bookings.where(~is_train)


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit the estimator on the features and return its linear predictor as a column expression."""
    model = estimator.fit(df.withColumn("features", array_to_vector(array(*features))))
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _with_carrier_adjustment(
    test_df: DataFrame, train_df: DataFrame, adjustment: Column
) -> DataFrame:
    adjustments = train_df.groupBy("carrier").agg(adjustment.alias("adjustment"))
    return skew_join_aggregate(test_df, adjustments, ["carrier"], "left").withColumn(
        "adjustment", coalesce_zero("adjustment")
    )


def predict_freight_rates(facts: DataFrame, cutoff: str | date) -> DataFrame:
    """Return the actual and predicted amount of each invoiced load on or after the cutoff, training on earlier loads.

    The model is structured like a freight tariff: a base charge per mode, per-mode rates for distance, weight and
    their interaction, a distance-based spot-market premium, and a percentage adjustment per carrier.

    Inputs are not clipped. Iterative reweighting under a Cauchy loss gives outliers, such as an invoice with extra
    digits, almost no weight. Larger loads are also downweighted, so a mistyped distance cannot distort the fit.
    """
    amount = col("label")
    distance = col("distance")
    weight = col("weight")
    invoiced_loads = facts.where(
        isnotnull("report_dt")
        & (col("total_invoice_amount") > 0)
        & (col("distance_miles") > 0)
        & (col("total_weight") > 0)
    )
    train_df, test_df = _train_test_split(
        invoiced_loads, cutoff, col("total_invoice_amount")
    )
    min_amount, median_amount = train_df.agg(
        F.min(amount), percentile_approx(amount, 0.5, 1000)
    ).first()
    if min_amount is None:
        return test_df.select(
            LOAD_ID, *alias_columns(actual_amount=amount, predicted_amount=lit(0.0))
        )

    base_terms = (1.0, distance, weight, distance * weight)
    features = [
        to_indicator(col("mode") == mode) * term
        for mode in MODES
        for term in base_terms
    ]
    features = [*features[1:], to_indicator(col("is_spot")) * distance]
    estimator = LinearRegression(
        solver="normal", regParam=1e-4 * median_amount, weightCol="say"
    )
    fit_df, prediction = train_df.where(_valid_quantity_or_zero(amount) > 0), lit(
        median_amount
    )

    def cauchy_weight(tolerance: float) -> Column:
        return 1 / (
            1
            + ((greatest(amount / prediction, prediction / amount) - 1) / tolerance)
            ** 2
        )

    for tolerance in TOLERANCES:
        sample_weight = cauchy_weight(tolerance) / ((1 + distance) * (1 + weight)) ** 2
        prediction = greatest(
            _fit_linear_predictor(
                estimator, fit_df.withColumn("say", sample_weight), features
            ),
            lit(min_amount),
        )

    robust_weight = cauchy_weight(TOLERANCES[-1])
    markup = F.sum(robust_weight * (amount / prediction - 1)) / (
        F.sum(robust_weight) + CARRIER_PRIOR_LOADS
    )
    return _with_carrier_adjustment(test_df, fit_df, markup).select(
        LOAD_ID,
        *alias_columns(
            actual_amount=amount, predicted_amount=prediction * (1 + col("adjustment"))
        ),
    )


def predict_late_deliveries(facts: DataFrame, cutoff: str | date) -> DataFrame:
    """Return the late flag and booking-time late probability of each delivered load on or after the cutoff.

    Fits a logistic regression on mode, distance, season and the spot-market flag, then adjusts for carrier history.
    """

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))

    label = col("label")
    distance = col("distance")
    delivered = facts.dropna(subset=["report_dt", "delivery_appt", "actual_delivery"])
    train_df, test_df = _train_test_split(
        delivered, cutoff, to_indicator(col("actual_delivery") > col("delivery_appt"))
    )
    load_count, late_count = train_df.agg(count("*"), count_if(label == 1)).first()
    base_rate = (late_count + 1) / (load_count + 2)
    if late_count in (0, load_count):
        return test_df.select(
            LOAD_ID,
            *alias_columns(was_late=label == 1, late_probability=lit(base_rate)),
        )

    season_angle = radians(dayofyear("report_dt") * 360 / 365)
    features = [
        *(to_indicator(col("mode") == mode) for mode in MODES[1:]),
        *(
            log1p(distance),
            to_indicator(distance == 0),
            to_indicator(col("is_spot")),
            sin(season_angle),
            cos(season_angle),
        ),
    ]
    # Regularisation acts as a fixed prior on each coefficient, so its influence decreases as the training set grows.
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=10 / load_count, maxIter=25, tol=1e-4),
        train_df,
        features,
    )

    probability = sigmoid(log_odds)
    hessian = F.sum(
        probability * (1 - probability)
    ) + CARRIER_PRIOR_LOADS * base_rate * (1 - base_rate)
    return _with_carrier_adjustment(
        test_df, train_df, F.sum(label - probability) / hessian
    ).select(
        LOAD_ID,
        *alias_columns(
            was_late=label == 1, late_probability=sigmoid(log_odds + col("adjustment"))
        ),
    )
