"""Test that multi-step queries recover from executor loss after each checkpoint."""

import pytest

from tallyhouse.plans.films import queries as films
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.indicators import queries as indicators
from tests.compare import assert_rows, collect_sorted_rows


def simulate_executor_loss(spark):
    """Unregister all shuffle output and remove all cached RDD blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query", [flights.airport_legs_to_hub, films.similar_films, indicators.growth_ranks]
)
def test_result_is_unchanged_after_executor_loss(
    spark, awkward_dir, monkeypatch, query
):
    baseline = query(spark, awkward_dir)
    original_checkpoint = type(baseline).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    monkeypatch.setattr(type(baseline), "checkpoint", checkpoint_with_executor_loss)
    assert_rows(query(spark, awkward_dir), collect_sorted_rows(baseline))
