"""Per-asset model selection, comparing candidates on the same hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from fleetwatt.functions import accuracy
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.splits import (
    is_test,
    is_train,
    positional_rank,
    split_each_asset,
)
from fleetwatt.schemas import PREDICTION, TARGET

SELECTION_SHARE = 0.5


def compare_candidates(predictions: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Compute the MAE per asset and ``job`` on the hours shared by all of that asset's jobs.

    An hour is shared if each of those jobs has it with the same target. The earlier half of these
    hours selects the ``champion``, with ties going to the job listed first. The later half is a
    holdout to validate the choice. Assets with fewer than two shared hours are excluded.
    """
    job = col("job")
    job_bit = coalesce(
        *[when(job == name, 1 << index) for index, name in enumerate(jobs)]
    )
    abs_error = accuracy.absolute_error(TARGET, PREDICTION)

    def pivot_errors_by_job(df: DataFrame) -> DataFrame:
        return df.groupBy("asset_id", "ts").agg(
            bit_or(job_bit).alias("present"),
            when(F.min(TARGET) == F.max(TARGET), F.min(TARGET)).alias("actual"),
            *[F.max(when(job == name, abs_error)).alias(name) for name in jobs],
        )

    shared_hours = (
        SkewAwareGroups.of(predictions, "asset_id")
        .transform(pivot_errors_by_job)
        .with_totals({"candidates": bit_or("present")})
        .where((col("present") == col("candidates")) & isnotnull("actual"))
        .store_heavy()
    )
    job_results = [
        struct(
            avg(when(is_train(), col(name))).alias("selection_mae_mw"),
            lit(index).alias("place"),
            lit(name).alias("job"),
            avg(when(is_test(), col(name))).alias("check_mae_mw"),
        )
        for index, name in enumerate(jobs)
    ]
    asset_metrics = split_each_asset(
        shared_hours, positional_rank(SELECTION_SHARE)
    ).summarize(
        count_if(is_train()).alias("selection_rows"),
        count_if(is_test()).alias("check_rows"),
        avg("actual").alias("mean_actual_mw"),
        array(*job_results).alias("results"),
    )
    candidates = F.filter("results", lambda result: result.selection_mae_mw.isNotNull())
    metric_columns = [
        "selection_rows",
        "check_rows",
        "mean_actual_mw",
        "selection_mae_mw",
        "check_mae_mw",
    ]
    is_champion = (job == array_min(candidates).job).alias("champion")
    return asset_metrics.select("*", inline(candidates)).select(
        "asset_id", "job", *metric_columns, is_champion
    )
