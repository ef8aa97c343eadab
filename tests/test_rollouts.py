"""Test rollout effect estimates against a weighted regression with explicit lane and week fixed effects."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pytest import approx

from laneledger.models.rollouts import MEASURES, METRICS, rollout_benefits
from tests.builders import FISCAL_YEAR_STARTS, fiscal_week, make_tables, collect_dicts


def estimate(spark, weekly_rows: list[dict], go_live_weeks: dict[int, tuple]) -> dict:
    """Return rollout benefits keyed by (measure, metric).

    Each lane goes live the day before the given weeks and has a redundant schedule row three weeks later.
    """
    schedule = [
        {"ship_dc": str(lane), "dest_dc": "Z"}
        | {
            f"{measure}_act_go_live_dt": week
            and FISCAL_YEAR_STARTS[2025] + timedelta(weeks=week - 1 + delay, days=-1)
            for measure, week in zip(MEASURES, first_weeks)
        }
        for lane, first_weeks in go_live_weeks.items()
        for delay in (0, 3)
    ]
    tables = make_tables(spark, lane_rollouts=schedule)
    rows = [
        {"ship_lane": f"{row['lane']}-Z", **fiscal_week(2025, row["week"]), **row}
        for row in weekly_rows
    ]
    weekly_df = spark.createDataFrame(pa.Table.from_pylist(rows + rows[::2]))
    results = collect_dicts(
        rollout_benefits(weekly_df, tables.lane_rollouts, tables.fiscal_days)
    )
    return {(row["measure"], row["metric"]): row for row in results}


def generate_weekly_rows(rng: random.Random, num_lanes: int) -> list[dict]:
    return [
        {"lane": lane, "week": week, "total_trailers": rng.randint(1, 40)}
        | {amount_column: rng.uniform(1, 9000) for amount_column in METRICS.values()}
        for lane in range(num_lanes)
        for week in rng.sample(range(1, 16), rng.randint(1, 15))
    ]


def test_effects_match_weighted_least_squares(spark):
    rng = random.Random(2)
    rows = generate_weekly_rows(rng, 25)
    go_live_weeks = {
        lane: tuple(rng.choice([None, rng.randint(1, 17)]) for _ in MEASURES)
        for lane in range(25)
    }
    live_flags = np.array(
        [
            [row["week"] >= (start or 99) for start in go_live_weeks[row["lane"]]]
            for row in rows
        ]
    )
    lane, week, trailers = (
        np.array([row[name] for row in rows])
        for name in ("lane", "week", "total_trailers")
    )
    design_matrix = (
        np.column_stack([live_flags, np.eye(25)[lane], np.eye(16)[week]])
        * np.sqrt(trailers)[:, None]
    )

    actual = estimate(spark, rows, go_live_weeks)
    for metric, amount_column in METRICS.items():
        coefficients = np.linalg.lstsq(
            design_matrix, [row[amount_column] for row in rows] / np.sqrt(trailers)
        )[0]
        for measure, effect, is_live in zip(MEASURES, coefficients, live_flags.T):
            treated_trailers = trailers[is_live].sum()
            expected = [
                len(set(lane[is_live])),
                treated_trailers,
                approx(effect),
                approx(effect * treated_trailers),
            ]
            assert list(actual[measure, metric].values())[2:] == expected


def test_unidentifiable_measures_have_null_effects(spark):
    rows = generate_weekly_rows(random.Random(3), 8)
    for row in rows:
        cube_per_trailer = (
            100.0 + row["lane"] + row["week"] + 7 * (row["week"] > row["lane"])
        )
        row["total_cube"] = cube_per_trailer * row["total_trailers"]
    collinear = estimate(
        spark, rows, {lane: (lane + 1, 12 - lane, 12 - lane) for lane in range(8)}
    )
    all_or_none = estimate(
        spark, rows, {lane: (lane + 1, 9, None) for lane in range(8)}
    )
    for actual in (collinear, all_or_none):
        assert [
            actual[measure, "cube_per_trailer"]["effect"] for measure in MEASURES
        ] == [approx(7), None, None]
