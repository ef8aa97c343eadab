"""Test that multi-step jobs return correct results after executor loss between steps."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from laneledger.plans.catalog import get_all_queries
from laneledger.plans.sql import render_equivalent_sql
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "hub_rank",
        "po_linked_loads",
        "cheapest_relay_routes",
        "facility_dwell",
        "lane_mix",
    ],
)
def test_recovers_from_executor_loss_after_every_checkpoint(
    spark, tiny_dir, monkeypatch, name
):
    original_checkpoint = DataFrame.checkpoint
    executor_losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(
        get_all_queries()[name](spark, tiny_dir), render_equivalent_sql(name), tiny_dir
    )
    assert executor_losses
