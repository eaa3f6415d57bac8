"""MLlib pipelines that combine vector assembly, scaling and regression in one persistable model."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from meterline.execution import cached
from meterline.models.linear import RIDGE_PENALTY
from meterline.operators.cleaning import drop_non_finite, warn_dropped_rows
from meterline.operators.evaluation import PREDICTION


def _create_untrained_pipeline() -> PipelineModel:
    """Create the fallback model for an empty training set, which always predicts null."""
    statement = f"SELECT *, CAST(NULL AS DOUBLE) AS {PREDICTION} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def build_assembler(
    features: Sequence[str], output_col: str = "features"
) -> VectorAssembler:
    """Build the stage that assembles numeric columns into one vector. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol=output_col, handleInvalid="keep"
    )


def fit_pipeline(
    train: DataFrame, label: str, features: Sequence[str], regressor: Estimator
) -> PipelineModel:
    """Fit an assembler, a unit-variance scaler and any MLlib regressor on the finite rows."""
    stages = [
        build_assembler(features, "packed_features"),
        StandardScaler(inputCol="packed_features", outputCol="features"),
        regressor.copy().setFeaturesCol("features").setLabelCol(label),
    ]
    with cached(train.select(label, *features)) as selected_df:
        finite_df = drop_non_finite(selected_df)
        finite_count = finite_df.count()
        warn_dropped_rows(selected_df.count() - finite_count)
        return (
            Pipeline(stages=stages).fit(finite_df)
            if finite_count
            else _create_untrained_pipeline()
        )


def fit_ridge_pipeline(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float = RIDGE_PENALTY,
) -> PipelineModel:
    """Fit the MLlib pipeline equivalent of ``fit_linear`` with the same penalty."""
    return fit_pipeline(
        train, label, features, LinearRegression(regParam=penalty, solver="normal")
    )
