"""Global models trained across many assets, using MLlib gradient-boosted tree pipelines."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, isnull, lit, struct, xxhash64

from fleetwatt.errors import MissingInputError, NoUsableRowsError
from fleetwatt.functions.numeric import clip
from fleetwatt.models.histogram_trees import BinnedRows, binned_rows, fit_boosted_trees
from fleetwatt.models.specs import BoostingParams, ModelSpec
from fleetwatt.models.tree_export import to_mllib
from fleetwatt.models.tree_scoring import build_batch_scorer
from fleetwatt.schemas import KEY, PREDICTION, WIND_PREDICTION, require_columns
from fleetwatt.session import run_concurrently
from fleetwatt.sources import files

MODEL_KIND = "gradient_boosted_trees"
THOROUGH_CONF_KEY = "spark.fleetwatt.thoroughTraining"
SMALL_FIT_CONF_KEY = "spark.fleetwatt.smallFitRows"
DEFAULT_SMALL_FIT_ROWS = 1_000_000

_POSITION_COL = "_place"
_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"
_MISSING_FLAG_PREFIX = "_missing_"


@dataclass(frozen=True)
class BoostedModel:
    """A fitted pipeline that stores its feature list and flags nulls in optional features."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a model written by ``save``. A partially written model is treated as missing."""
        if not files.is_complete(spark, path):
            raise MissingInputError(f"No saved model at {path}; train it first")
        return cls(PipelineModel.load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline in MLlib's native format. The path must not already exist."""
        self.pipeline.write().save(path)
        files.write_text(spark, files.join(path, "_SUCCESS"), "")

    @property
    def features(self) -> list[str]:
        """The feature columns in model order, excluding missing-value flags."""
        input_cols = self.pipeline.stages[-2].getInputCols()
        return [
            name for name in input_cols if not name.startswith(_MISSING_FLAG_PREFIX)
        ]

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances in descending order, breaking ties by feature order.

        The importance of a missing-value flag is added to that of its source feature.
        """
        *_, assembler, gbt_model = self.pipeline.stages
        totals = dict.fromkeys(self.features, 0.0)
        for name, importance in zip(
            assembler.getInputCols(), gbt_model.featureImportances.toArray()
        ):
            totals[name.removeprefix(_MISSING_FLAG_PREFIX)] += float(importance)
        rounded = [(name, round(importance, 5)) for name, importance in totals.items()]
        return sorted(rounded, key=lambda entry: -entry[1])

    def predict(
        self,
        rows: DataFrame,
        output: str = PREDICTION,
        only_where: Column | None = None,
        in_batches: bool = True,
    ) -> DataFrame:
        """Add a prediction column. Rows outside ``only_where`` get null and may have null features.

        Scoring with ``in_batches`` is faster, but a query plan that chains predictions would need
        one Python worker per prediction.
        """
        features = self.features
        require_columns(rows, features, "the rows to score")
        should_score = lit(True) if only_where is None else only_where
        # Wrap the original row in a struct so that imputation doesn't overwrite its values.
        packed_df = rows.select(
            struct("*").alias("_row"), should_score.alias("_wanted")
        )
        feature_exprs = [f"if(_wanted, _row.{name}, 0) AS {name}" for name in features]
        features_df = packed_df.selectExpr("*", *feature_exprs)
        if in_batches and self._scorer:
            *imputers, assembler, _ = self.pipeline.stages
            feature_array = array(
                *[col(name).cast("double") for name in assembler.getInputCols()]
            )
            imputed_df = PipelineModel(imputers).transform(features_df)
            scored_df = imputed_df.withColumn(
                _PREDICTION_COL, self._scorer(feature_array)
            )
        else:
            scored_df = self.pipeline.transform(features_df)
        return scored_df.selectExpr(
            "_row.*", f"if(_wanted, {_PREDICTION_COL}, NULL) AS {output}"
        )

    @cached_property
    def _scorer(self) -> Callable[[Column], Column] | None:
        return build_batch_scorer(self.pipeline.stages[-1])


def settings_for(spark: SparkSession, spec: ModelSpec) -> BoostingParams:
    """Return the spec's thorough hyperparameters if enabled in the session, else its defaults."""
    is_thorough = spark.conf.get(THOROUGH_CONF_KEY, "false").lower() == "true"
    return spec.thorough if is_thorough else spec.default


def fit(
    rows: DataFrame, spec: ModelSpec, *candidates: BoostingParams
) -> tuple[list[BoostedModel], int]:
    """Fit one model per candidate on all rows, and return the models and the row count.

    Tables too large for MLlib's caches are trained by ``histogram_trees``, with the same algorithm
    and hyperparameters. In both cases, the same rows and seed give the same model on any cluster.
    The input is scanned several times, so materialize it first.
    """
    require_columns(
        rows, [*KEY, *spec.features, spec.label], f"the {spec.name} training rows"
    )
    row_count, *means = rows.agg(count("*"), *map(avg, spec.may_be_missing)).first()
    if not row_count:
        raise NoUsableRowsError(f"No complete rows to train the {spec.name} model on")

    flag_cols = [_MISSING_FLAG_PREFIX + name for name in spec.may_be_missing]
    preparation = [
        VectorAssembler(inputCols=[*spec.features, *flag_cols], outputCol=_FEATURES_COL)
    ]
    if spec.may_be_missing:
        preparation.insert(0, _build_imputer(dict(zip(spec.may_be_missing, means))))
    row_hash = xxhash64(*KEY, *map(isnull, spec.may_be_missing))
    hashed_df = rows.select(row_hash.alias(_POSITION_COL), *spec.features, spec.label)
    small_fit_threshold = int(
        rows.sparkSession.conf.get(SMALL_FIT_CONF_KEY, str(DEFAULT_SMALL_FIT_ROWS))
    )
    fit_candidates = (
        _fit_on_vectors if row_count <= small_fit_threshold else _fit_on_histograms
    )
    gbt_models = fit_candidates(hashed_df, row_count, preparation, spec, candidates)
    return [
        BoostedModel(PipelineModel([*preparation, gbt_model]))
        for gbt_model in gbt_models
    ], row_count


def apply_residual_correction(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Add the predicted residual and the corrected forecast, both clipped to farm capacity."""
    capacity = col("capacity_mw")
    corrected = col("physics_forecast_mw") + col("predicted_correction_mw")
    return (
        model.predict(rows, "predicted_correction_mw")
        .withColumn(
            "predicted_correction_mw",
            clip("predicted_correction_mw", -capacity, capacity),
        )
        .withColumn(WIND_PREDICTION, clip(corrected, 0.0, capacity))
    )


def _fit_on_vectors(
    rows: DataFrame,
    row_count: int,
    preparation: list[Transformer],
    spec: ModelSpec,
    candidates: Sequence[BoostingParams],
) -> list[GBTRegressionModel]:
    """Fit with MLlib, partitioning and sorting deterministically since it samples by partition."""
    sorted_df = rows.repartition(
        _choose_num_partitions(row_count), _POSITION_COL
    ).sortWithinPartitions(_POSITION_COL)
    # Persist because MLlib scans its input four times before it has cached a binned copy.
    vectors_df = (
        PipelineModel(preparation)
        .transform(sorted_df)
        .select(_FEATURES_COL, spec.label)
        .persist()
    )
    try:
        fit_tasks = [
            partial(_build_regressor(spec, settings).fit, vectors_df)
            for settings in candidates
        ]
        return run_concurrently(rows.sparkSession, fit_tasks)
    finally:
        vectors_df.unpersist()


def _fit_on_histograms(
    rows: DataFrame,
    row_count: int,
    preparation: list[Transformer],
    spec: ModelSpec,
    candidates: Sequence[BoostingParams],
) -> list[GBTRegressionModel]:
    """Fit with ``histogram_trees``. Candidates with the same bin count share one binned dataset."""
    spark = rows.sparkSession
    *imputers, assembler = preparation
    imputed_df = PipelineModel(imputers).transform(rows)
    features = assembler.getInputCols()

    def fit_candidate(
        binned: BinnedRows, settings: BoostingParams
    ) -> GBTRegressionModel:
        return to_mllib(
            spark,
            fit_boosted_trees(binned, settings),
            binned.edges,
            _build_regressor(spec, settings),
        )

    with ExitStack() as stack:
        bin_rows = partial(
            binned_rows, imputed_df, features, spec.label, _POSITION_COL, row_count
        )
        by_bin_count = {
            n: stack.enter_context(bin_rows(n)) for n in {c.bins for c in candidates}
        }
        return run_concurrently(
            spark, [partial(fit_candidate, by_bin_count[c.bins], c) for c in candidates]
        )


def _build_regressor(spec: ModelSpec, settings: BoostingParams) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_FEATURES_COL,
        labelCol=spec.label,
        predictionCol=_PREDICTION_COL,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        # MLlib fits each tree to the squared-error gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=settings.seed,
    )


def _build_imputer(means: dict[str, float | None]) -> SQLTransformer:
    """Build a stage that imputes nulls with training means and flags them for trees to split on.

    Unlike ``Imputer``, it accepts all-null columns, such as from a sensor that never worked.
    """
    select_exprs = [
        f"coalesce({name}, {mean or 0:.6e}) AS {name}" for name, mean in means.items()
    ]
    select_exprs += [
        f"double({name} IS NULL) AS {_MISSING_FLAG_PREFIX}{name}" for name in means
    ]
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(means)}), {', '.join(select_exprs)} FROM __THIS__"
    )


def _choose_num_partitions(row_count: int) -> int:
    """Use eight partitions per 2M rows, or fewer for small tables where task overhead dominates."""
    return min(row_count // 20_000 + 1, 8 * math.ceil(row_count / 2_000_000))
