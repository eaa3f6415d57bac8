"""Regression evaluation metrics. Error is defined as prediction minus label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.numeric import round_scaled, has_multiple_values
from meterline.operators.sampling import SPLIT, top_n_rows

PREDICTION = "prediction"


def mean_squared_error(label: str, prediction: str) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return F.avg(F.pow(F.col(prediction) - F.col(label), 2))


def regression_metrics(
    scored: DataFrame,
    label: str,
    by: Sequence[str] = (),
    prediction: str = PREDICTION,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``trips``, ``mse``, ``rmse``, ``mae``, ``bias`` and ``r2`` per group in one pass.

    Undefined metrics, such as ``r2`` for a constant label, are null. Additional aggregates
    passed in ``also`` are computed in the same pass.
    """
    error = F.col(prediction) - F.col(label)
    mse = mean_squared_error(label, prediction)
    # Round off floating-point noise so that predicting the mean scores exactly 0.
    r2 = F.round(1 - F.try_divide(mse, F.var_pop(label)), 13)
    return scored.groupBy(*by).agg(
        F.count("*").alias("trips"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(has_multiple_values(label), r2).alias("r2"),
        *also,
    )


def metrics_by_split(
    scored: DataFrame, label: str, rounded_column: str | None = None
) -> DataFrame:
    """Compute train and test metrics. Bias and the ``rounded_column`` errors are test-only."""
    rounded_mse = (
        mean_squared_error(label, rounded_column)
        if rounded_column
        else F.lit(None).cast("double")
    )
    rounded_metrics = [
        rounded_mse.alias("rounded_mse"),
        F.sqrt(rounded_mse).alias("rounded_rmse"),
    ]
    test_only_metrics = (
        F.when(F.col(SPLIT) == "test", F.col(name)).alias(name)
        for name in ("bias", "rounded_mse", "rounded_rmse")
    )
    metrics = regression_metrics(scored, label, [SPLIT], also=rounded_metrics)
    return metrics.select(
        SPLIT, "trips", "mse", "rmse", "mae", "r2", *test_only_metrics
    )


def metrics_by_segment(
    scored: DataFrame, label: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute metrics per ``dimension`` (column) and ``segment`` (value) in one pass."""
    stacked = scored.unpivot(
        [label, PREDICTION], list(dimensions), "dimension", "segment"
    )
    return regression_metrics(stacked, label, ["dimension", "segment"])


def compare_predictions(
    df: DataFrame,
    label: str,
    predictions: Mapping[str, Column],
    name_column: str = "model",
) -> DataFrame:
    """Compute metrics for several named predictions over the same rows in one pass.

    Returns one row per name, even when the input is empty.
    """
    scored = df.select(
        label, *(prediction.alias(name) for name, prediction in predictions.items())
    )
    stacked = scored.unpivot(label, list(predictions), name_column, PREDICTION)
    names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(predictions))).alias(name_column)
    )
    metrics = regression_metrics(stacked, label, [name_column])
    return names.join(metrics, name_column, "left").fillna({"trips": 0})


def learning_curve(
    split_df: DataFrame, label: str, predictions: Mapping[int, Column]
) -> DataFrame:
    """Compute train and test RMSE for ensemble predictions keyed by number of ``trees``."""
    split_masks = {split: F.col(SPLIT) == split for split in ("train", "test")}
    points = (
        F.struct(
            F.lit(num_trees).alias("trees"),
            *(
                F.count_if(mask).alias(f"{split}_rows")
                for split, mask in split_masks.items()
            ),
            *(
                F.sqrt(F.avg(F.when(mask, F.pow(prediction - F.col(label), 2)))).alias(
                    f"{split}_rmse"
                )
                for split, mask in split_masks.items()
            ),
        )
        for num_trees, prediction in predictions.items()
    )
    return split_df.agg(F.array(*points).alias("points")).select(F.inline("points"))


def largest_residuals(scored: DataFrame, label: str, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the largest absolute residual, breaking ties by lowest ``key``."""
    residual = (F.col(label) - F.col(PREDICTION)).alias("residual")
    top_residuals = top_n_rows(
        scored.select(key, label, PREDICTION, residual),
        n,
        F.abs("residual").desc(),
        key,
    )
    return top_residuals.select(key, "place", label, PREDICTION, "residual")


def round_predictions(
    scored: DataFrame, output_column: str = "rounded", digits: int = 2
) -> DataFrame:
    """Add ``output_column`` with the prediction rounded half to even, by default to cents."""
    return scored.withColumn(output_column, round_scaled(F.col(PREDICTION), digits))
