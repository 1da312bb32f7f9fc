"""Row-level forecast errors, aggregate accuracy metrics and model health grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, get, greatest, lit, sqrt, try_divide

from fleetwatt.functions import ColumnOrName, as_column

# Health grades from best to worst, and the MAE thresholds (MW) at which the next grade starts.
HEALTH_GRADES = ("EXCELLENT", "GOOD", "WARNING", "POOR")
HEALTH_LIMITS_MW = (30, 60, 100)


def error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the signed error; over-prediction is positive."""
    return as_column(predicted) - as_column(actual)


def absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the absolute error."""
    return F.abs(error(actual, predicted))


def percentage_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the absolute percentage error, with the denominator floored at 1 MW."""
    return 100 * absolute_error(actual, predicted) / greatest(F.abs(actual), lit(1.0))


def mae(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: mean absolute error."""
    return avg(absolute_error(actual, predicted))


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: root mean squared error."""
    signed_error = error(actual, predicted)
    return sqrt(avg(signed_error * signed_error))


def bias(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: mean signed error."""
    return avg(error(actual, predicted))


def mape(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate: mean absolute percentage error."""
    return avg(percentage_error(actual, predicted))


def pinball_loss(actual: ColumnOrName, quantile: ColumnOrName, level: float) -> Column:
    """Aggregate: mean pinball loss of a quantile forecast at the given level."""
    signed_error = error(actual, quantile)
    return avg(greatest((1 - level) * signed_error, -level * signed_error))


def mae_and_rmse(
    actual: ColumnOrName, predicted: ColumnOrName, prefix: str = ""
) -> list[Column]:
    """Return the aggregate columns ``<prefix>mae_mw`` and ``<prefix>rmse_mw``."""
    return [
        mae(actual, predicted).alias(f"{prefix}mae_mw"),
        rmse(actual, predicted).alias(f"{prefix}rmse_mw"),
    ]


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: weighted mean. Assumes the values are non-null."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def share(condition: ColumnOrName) -> Column:
    """Aggregate: the fraction of rows that meet the condition."""
    return avg(as_column(condition).cast("double"))


def improvement_pct(baseline_error: ColumnOrName, model_error: ColumnOrName) -> Column:
    """Return the percentage error reduction over the baseline; null if the baseline error is 0."""
    return try_divide(
        100 * (as_column(baseline_error) - as_column(model_error)), baseline_error
    )


def health_level(mae_mw: ColumnOrName) -> Column:
    """Return the index into ``HEALTH_GRADES``, rounding the MAE first to match the reports."""
    rounded_mae = F.round(mae_mw, 3)
    return sum((rounded_mae >= threshold).cast("int") for threshold in HEALTH_LIMITS_MW)


def health(mae_mw: ColumnOrName) -> Column:
    """Return the model health grade for the given MAE."""
    return get(lit(list(HEALTH_GRADES)), health_level(mae_mw))
