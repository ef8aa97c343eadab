"""Test approximate aggregations against exact results and evaluate models on holdout data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from laneledger.plans.analyses.queries import (
    tracked_loads_approx,
    transit_percentiles_approx,
)
from laneledger.plans.predictions import queries as predictions
from laneledger.plans.sql import render_equivalent_sql
from laneledger.sources.tables import Tables
from tests.builders import (
    address,
    bag,
    bill,
    carrier,
    make_event,
    load,
    make_tables,
    plants,
)
from tests.compare import assert_same_rows, connect_duckdb


def run_reference_sql(
    data_dir: str, query_name: str, sql_suffix: str = ""
) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"FROM ({render_equivalent_sql(query_name)}) {sql_suffix}"
        ).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["hostile_dir", "medium_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_transit_percentile_rank_error_is_within_one_percent(spark, any_dir):
    join_keys = ["origin_state", "dest_state", "carrier_mode"]
    hours = run_reference_sql(
        any_dir,
        "load_facts",
        f"SELECT {', '.join(join_keys)}, list(transit_hrs) AS hours "
        "WHERE transit_hrs >= 0 AND origin_state || dest_state IS NOT NULL GROUP BY ALL",
    )
    result = to_pandas(transit_percentiles_approx(spark, any_dir))
    lanes = result.merge(hours, on=join_keys)
    assert len(lanes) == len(result) == len(hours) > 0
    for lane in lanes.itertuples():
        assert lane.load_count == len(lane.hours)
        for quantile, estimate in [
            (0.5, lane.p50_hours),
            (0.9, lane.p90_hours),
            (0.99, lane.p99_hours),
        ]:
            assert estimate in lane.hours
            assert (
                np.mean(lane.hours < estimate) - 0.01
                <= quantile
                <= np.mean(lane.hours <= estimate) + 0.01
            )


def test_tracked_loads_are_within_five_percent(spark, any_dir):
    with connect_duckdb(any_dir) as connection:
        exact_counts = connection.sql(
            "SELECT grain, bucket, count(*) AS messages, count(DISTINCT master_bol_id) AS loads FROM ("
            " SELECT unnest(['week', 'period', 'year']) AS grain, master_bol_id,"
            "        unnest([year_week, year_period, fiscal_year]) AS bucket"
            " FROM status_events JOIN fiscal_days ON date_date = make_timestamp(epoch_us(actual_date))::DATE"
            ") GROUP BY ALL"
        ).df()
    result = to_pandas(tracked_loads_approx(spark, any_dir))
    joined = result.merge(exact_counts, on=["grain", "bucket", "messages"])
    assert len(joined) == len(result) == len(exact_counts) > 0
    assert (
        abs(joined.tracked_loads - joined.loads) <= np.maximum(2, 0.05 * joined.loads)
    ).all()


def test_rate_model_halves_mae_of_mean_baseline(spark, data_dir):
    priced = run_reference_sql(
        data_dir,
        "load_facts",
        "WHERE report_dt IS NOT NULL AND total_invoice_amount > 0 AND distance_miles > 0 AND total_weight > 0",
    )
    train = priced[priced.report_dt < "2025-08-01"]
    holdout = priced[priced.report_dt >= "2025-08-01"]
    result = to_pandas(predictions.freight_rate_model(spark, data_dir))
    expected = sorted(zip(holdout.master_bol_id, holdout.total_invoice_amount))
    assert sorted(zip(result.master_bol_id, result.actual_amount)) == expected
    baseline_mae = abs(result.actual_amount - train.total_invoice_amount.mean()).mean()
    assert (
        abs(result.actual_amount - result.predicted_amount).mean() <= 0.5 * baseline_mae
    )


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    holdout = run_reference_sql(
        data_dir, "load_facts", "WHERE report_dt >= '2025-08-01'"
    )
    holdout = holdout.dropna(subset=["actual_delivery", "delivery_appt"])
    result = to_pandas(predictions.late_delivery_model(spark, data_dir))
    was_late = holdout.actual_delivery > holdout.delivery_appt
    assert sorted(zip(result.master_bol_id, result.was_late)) == sorted(
        zip(holdout.master_bol_id, was_late)
    )
    n_late = result.was_late.sum()
    n_on_time = (~result.was_late).sum()
    auc = (
        result.late_probability.rank()[result.was_late].sum()
        - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert auc >= 0.65
    assert abs(result.late_probability.mean() - result.was_late.mean()) <= 0.08


def test_models_return_valid_predictions_for_edge_case_loads(spark, hostile_dir):
    amounts = to_pandas(
        predictions.freight_rate_model(spark, hostile_dir, cutoff="2025-03-05")
    ).predicted_amount
    assert len(amounts) and np.isfinite(amounts).all() and (amounts >= 0).all()
    probabilities = to_pandas(
        predictions.late_delivery_model(spark, hostile_dir, cutoff="2025-03-05")
    ).late_probability
    assert len(probabilities) and probabilities.between(0, 1).all()


def make_booked_load_tables(
    spark, train_size: int, holdout_amount: int, holdout_delivery: str
):
    """Build tables with ``train_size`` training loads and two holdout loads.

    Training loads cost $2 per mile and are late only when the carrier is SLOW.
    """
    loads, charges, events = [], [], []
    for index in range(train_size + 2):
        is_holdout = index >= train_size
        load_id = str(index)
        miles = 100 + 10 * (index % 50)
        scac = ["SLOW", "FAST"][index % 2]
        carriers = [carrier(scac=scac, carrier_mode="Truckload", distance=str(miles))]
        day = "2025-09-01" if is_holdout else "2025-03-01"
        loads.append(
            load(
                load_id,
                drop_earliest=day,
                carriers=carriers,
                shipments=[{"actual_weight": "20000"}],
            )
        )
        charges.append(
            {
                "master_bol_id": load_id,
                "total_amount": str(holdout_amount if is_holdout else 2 * miles),
            }
        )
        delivery = (
            holdout_delivery
            if is_holdout
            else {"SLOW": "2025-03-03", "FAST": "2025-03-01"}[scac]
        )
        events += [
            make_event(load_id, "AB", "2025-03-02"),
            make_event(load_id, "X1", delivery),
        ]
    return make_tables(spark, loads=loads, price_charges=charges, status_events=events)


def test_models_learn_simple_rule_without_holdout_leakage(spark):
    tables = make_booked_load_tables(spark, 200, 1, "2025-03-01")
    altered_tables = make_booked_load_tables(spark, 200, 99_999, "2025-12-01")
    for model, label_column, expected in [
        (
            predictions.freight_rate_model,
            "actual_amount",
            pytest.approx([200, 220], rel=0.01),
        ),
        (predictions.late_delivery_model, "was_late", pytest.approx([1, 0], abs=0.2)),
    ]:
        scored_df = model(spark, tables).drop(label_column)
        assert [
            row[1] for row in scored_df.orderBy("master_bol_id").collect()
        ] == expected
        assert_same_rows(model(spark, altered_tables).drop(label_column), scored_df)


def test_rate_model_is_robust_to_outliers_and_extrapolates_to_long_distances(spark):
    train = [
        (100 + 10 * (index % 50), 2 * (100 + 10 * (index % 50))) for index in range(200)
    ]
    train += [(300, 10**12), (10**9, 600), (int("9" * 400), 600), (300, int("9" * 400))]
    loads, charges = [], []
    for index, (miles, amount) in enumerate([*train, (300, 1), (5000, 1), (6000, 1)]):
        day = "2025-03-01" if index < len(train) else "2025-09-01"
        carriers = [carrier(scac="ACME", carrier_mode="Truckload", distance=str(miles))]
        loads.append(
            load(
                str(index),
                drop_earliest=day,
                carriers=carriers,
                shipments=[{"actual_weight": "20000"}],
            )
        )
        charges.append({"master_bol_id": str(index), "total_amount": str(amount)})
    scored_df = predictions.freight_rate_model(
        spark, make_tables(spark, loads=loads, price_charges=charges)
    )
    assert [row[2] for row in sorted(scored_df.collect())] == pytest.approx(
        [600, 10_000, 12_000], rel=0.02
    )


@pytest.mark.parametrize("earlier", [0, 1])
def test_models_predict_with_little_or_no_training_data(spark, earlier):
    tables = make_booked_load_tables(spark, earlier, 1, "2025-03-01")
    for model in (predictions.freight_rate_model, predictions.late_delivery_model):
        assert [0 <= row[2] <= 200 for row in model(spark, tables).collect()] == [
            True,
            True,
        ]


def test_forecast_error_does_not_exceed_prior_quarter_mean_baseline(spark, data_dir):
    weekly = run_reference_sql(
        data_dir,
        "weekly_lane_costs",
        "WHERE fiscal_year = 2025 AND ship_lane IS NOT NULL",
    )
    weekly = weekly.pivot(
        index="ship_lane", columns="fiscal_week", values="total_trailers"
    )
    weekly = weekly.reindex(columns=range(1, 53)).fillna(0)
    active_lanes = weekly[(weekly.loc[:, 1:39] > 0).sum(axis=1) >= 8]
    result = to_pandas(predictions.lane_trailer_forecast(spark, data_dir))
    result = result.pivot(index="ship_lane", columns="fiscal_week")
    actual = active_lanes.loc[:, 40:52]
    assert result.actual_trailers.to_dict() == actual.to_dict()
    baseline_error = (
        (actual.sub(active_lanes.loc[:, 27:39].mean(axis=1), axis=0) ** 2)
        .to_numpy()
        .sum()
    )
    assert ((actual - result.forecast_trailers) ** 2).to_numpy().sum() <= baseline_error


def test_forecast_does_not_leak_future_data(spark, small_dir):
    tables = Tables.in_folder(spark, small_dir)
    is_future = (col("ship_year") == 2025) & (col("ship_week") >= 40)
    history_tables = tables.replace(
        freight_bills=tables.freight_bills.where(~is_future)
    )
    full_df, history_only_df = (
        predictions.lane_trailer_forecast(spark, source)
        for source in (tables, history_tables)
    )
    assert_same_rows(
        full_df.drop("actual_trailers"), history_only_df.drop("actual_trailers")
    )


def test_forecast_is_flat_for_constant_volume_without_prior_year(spark):
    bills = [bill(f"{week}", 1, week=week) for week in range(1, 40)]
    bills += [bill(f"rare {week}", 1, "B-A", week=week) for week in range(1, 8)] + [
        bill("cancel", 1, "B-A", week=8)
    ]
    tables = make_tables(spark, facilities=plants("A", "B"), freight_bills=bills)
    forecast_df = predictions.lane_trailer_forecast(spark, tables)
    assert bag(forecast_df) == bag([("A-B", week, 0, 1.0) for week in range(40, 53)])


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark, data_dir):
    result = to_pandas(predictions.pickup_zone_clusters(spark, data_dir))
    expected = run_reference_sql(
        data_dir,
        "load_endpoints",
        "SELECT round(latitude * 1e6), round(longitude * 1e6), count(DISTINCT master_bol_id) "
        "WHERE side = 'shipper' AND addr_type = 'Vendor' "
        "AND latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66 GROUP BY ALL",
    )
    assert sorted(result.iloc[:, :3].to_numpy().tolist()) == sorted(
        expected.to_numpy().tolist()
    )

    points = result[["lat_micro", "lng_micro"]].to_numpy() / 1e6
    weights = result.load_count.to_numpy()
    centroids = result[["center_lat", "center_lng"]].to_numpy()
    assert result.zone_id.between(0, 11).all()
    sq_distances = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2)
    assert ((points - centroids) ** 2).sum(axis=1) == pytest.approx(
        sq_distances.min(axis=1)
    )
    for members in result.groupby("zone_id").indices.values():
        assert (
            np.linalg.norm(
                np.average(
                    points[members] - centroids[members],
                    axis=0,
                    weights=weights[members],
                )
            )
            <= 0.25
        )
    sq_distances_to_mean = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert sq_distances.min(axis=1) @ weights <= 0.1 * sq_distances_to_mean @ weights


@pytest.mark.parametrize("count", [1, 5])
def test_each_point_is_a_centroid_when_fewer_points_than_clusters(spark, count):
    latitudes = random.Random(count).sample(range(25, 50), count)
    defaults = {
        "addr_type": "Vendor",
        "long_degrees": "90000000",
        "long_direction": "W",
    }
    addresses = [
        address("1", "shipper", lat_degrees=f"{lat}000000", **defaults)
        for lat in [*latitudes * 2, 0, 91]
    ]
    clusters_df = predictions.pickup_zone_clusters(
        spark, make_tables(spark, load_addresses=addresses)
    )
    assert bag(clusters_df, "center_lat", "load_count") == bag(
        [(lat, 1) for lat in latitudes]
    )
