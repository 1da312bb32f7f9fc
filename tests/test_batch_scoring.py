"""Tests that vectorized batch scoring matches the MLlib pipeline's predictions."""

import pytest
from pyspark.sql.functions import col, isnotnull, when

from fleetwatt.models import boosting
from fleetwatt.models.specs import BoostingParams, ModelSpec
from tests.support import assert_same_rows, get_physical_plan

SPEC = ModelSpec("plant", ("a", "b", "c"), BoostingParams(), "y", may_be_missing=("c",))


@pytest.fixture
def rows(spark):
    return spark.range(900, numPartitions=2).selectExpr(
        "timestamp_seconds(id) AS ts",
        "'WIND_A' AS asset_id",
        "(pmod(hash(id, 1), 50) - 25) / 7e9 AS a",
        "pmod(hash(id, 2), 24) AS b",
        "nullif(pmod(hash(id, 3), 6), 0) / 3 AS c",
        "1e9 * a * b + coalesce(9 * c, 70) AS y",
    )


@pytest.mark.parametrize("depth", [0, 6])
def test_predict_matches_mllib_using_single_arrow_udf(rows, depth):
    (model,), _ = boosting.fit(rows, SPEC, BoostingParams(trees=3, depth=depth))
    threshold_df = rows.withColumn("b", col("b") + 0.5)
    for input_df in (rows, threshold_df, rows.where("b < 0")):
        mllib_df = model.pipeline.transform(input_df).select(
            "ts", col("_prediction").alias("p")
        )
        assert_same_rows(
            model.predict(input_df, "p").select("ts", "p"), mllib_df, atol=1e-12
        )
    plan = get_physical_plan(model.predict(rows))
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_predict_allows_null_required_feature_only_in_skipped_rows(rows):
    (model,), _ = boosting.fit(rows, SPEC, BoostingParams(trees=1, depth=2))
    with_nulls_df = rows.withColumn("a", when(col("b") > 3, col("a")))
    scored = model.predict(with_nulls_df, "p", only_where=isnotnull("a")).collect()
    assert len(scored) == 900 and all(
        (row.a is None) == (row.p is None) for row in scored
    )
    with pytest.raises(Exception, match="lacks a feature"):
        model.predict(with_nulls_df).collect()
