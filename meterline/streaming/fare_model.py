"""Streaming error monitoring and incremental retraining for the linear fare model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.clock import truncate_to_hour
from meterline.models.baseline import Regressor
from meterline.models.linear import COEFFICIENTS_SCHEMA, solve_linear
from meterline.operators.cleaning import FARE_CLEANING
from meterline.operators.evaluation import PREDICTION, regression_metrics
from meterline.operators.moments import MOMENTS_SCHEMA, Moments, compute_moments
from meterline.schema import FARE, FARE_FEATURES
from meterline.sources.stored import BatchTable, UpdateLog
from meterline.streaming.common import deduplicate_stream, for_each_batch, write_updates


def _hourly_errors_log(spark: SparkSession, folder: str) -> UpdateLog:
    schema = "hour_start timestamp_ntz, messages bigint, rmse double, mae double, bias double"
    return UpdateLog(
        BatchTable(spark, f"{folder}/hourly_errors", schema), ["hour_start"]
    )


def start_error_monitor(
    messages: DataFrame, folder: str, model: Regressor, interval: str | None = None
) -> StreamingQuery:
    """Score clean meter messages, deduplicate them, and track error metrics by hour received."""
    scored = model.transform(FARE_CLEANING.clean(messages)).select(
        "message_id",
        truncate_to_hour(F.col("received_at")).alias("hour_start"),
        FARE,
        PREDICTION,
    )
    hourly_metrics = regression_metrics(
        deduplicate_stream(scored, "message_id"), FARE, ["hour_start"]
    ).select("hour_start", F.col("trips").alias("messages"), "rmse", "mae", "bias")
    return write_updates(
        hourly_metrics,
        _hourly_errors_log(messages.sparkSession, folder),
        folder,
        interval,
    )


def read_hourly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly error metrics as of the latest batch."""
    return _hourly_errors_log(spark, folder).read()


def _weights_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/weights", COEFFICIENTS_SCHEMA)


def start_model_refresh(
    trips: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """After each batch, refit and save the least-squares weights over all clean trips so far.

    Each batch adds its moments to the running totals, so earlier trips are never reread.
    """
    spark = trips.sparkSession
    moments_table = BatchTable(spark, f"{folder}/moments", MOMENTS_SCHEMA)

    def refit_model(batch_df: DataFrame, batch_id: int) -> None:
        moments = compute_moments(batch_df, [*FARE_FEATURES, FARE])
        if batch_id > 0:
            moments += Moments.from_table(moments_table.read_last(before=batch_id))
        moments_table.write(batch_id, moments.to_table(spark))
        model = solve_linear(moments, FARE, FARE_FEATURES)
        _weights_table(spark, folder).write(batch_id, model.coefficients(spark))

    return for_each_batch(FARE_CLEANING.clean(trips), refit_model, folder, interval)


def read_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model coefficients as of the latest batch."""
    return _weights_table(spark, folder).read_last()
