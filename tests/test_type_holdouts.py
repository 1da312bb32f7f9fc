"""Test that per-asset-type model metrics are computed from the published predictions."""

from fleetwatt.plans import training
from tests.support import get_physical_plan


def test_each_holdout_row_is_scored_once(spark, small_data, few_trees, monkeypatch):
    holdouts = []
    original_publish = training.TrainingResult.publish

    def publish_spy(training_result, lake, holdout):
        holdouts.append((get_physical_plan(holdout), holdout.first()))
        return original_publish(training_result, lake, holdout)

    monkeypatch.setattr(training.TrainingResult, "publish", publish_spy)
    predictions_df = training.type_day_ahead_training(spark, small_data)
    assert not any("UDF" in plan for plan, _ in holdouts)
    holdout_counts = {metrics.asset_type: metrics.test_rows for _, metrics in holdouts}
    assert holdout_counts == dict(
        predictions_df.groupBy("asset_type").count().collect()
    )
