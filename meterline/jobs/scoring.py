"""Batch scoring of new CSV files with the models saved by the training flows."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from meterline.jobs.output import JobOutput, open_trip_files
from meterline.models.baseline import ConstantModel
from meterline.models.ensemble import Ensemble
from meterline.models.linear import LinearModel
from meterline.operators.cleaning import DURATION_CLEANING, FARE_CLEANING, RowCounts
from meterline.operators.evaluation import (
    PREDICTION,
    compare_predictions,
    regression_metrics,
)
from meterline.operators.features import build_duration_frame, with_pickup_date
from meterline.operators.zones import ZONE_PAIR, Zones
from meterline.schema import FARE, MINUTES
from meterline.sources.trip_files import (
    LINE_KEY,
    NEXT_MONTH_FILES,
    CsvOptions,
    Uploads,
    get_session,
    cast_to_trip_schema,
)

_FARE_MODEL_CLASSES = {
    "least_squares": LinearModel,
    "forest": Ensemble,
    "boosting": Ensemble,
    "mean": ConstantModel,
}


def score_fares(
    uploads: Uploads,
    folder: str,
    model_folder: str,
    pattern: str = NEXT_MONTH_FILES,
    options: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Predict fares for files matching ``pattern`` using the models saved by a fare flow.

    Writes ``predictions`` to ``folder`` with one row per input trip, holding a ``scored`` flag
    (whether it passed cleaning) and each model's predicted fare. Also writes ``refused_files``,
    ``row_counts`` and a ``summary`` of each model's error metrics.
    """
    output = JobOutput(get_session(uploads), folder)
    raw = cast_to_trip_schema(
        open_trip_files(uploads, pattern, options, output).trips(*LINE_KEY)
    )
    trips = FARE_CLEANING.judge(raw, "scored")
    columns = {name: f"{name}_fare" for name in _FARE_MODEL_CLASSES}
    for name, model_class in _FARE_MODEL_CLASSES.items():
        predicted = model_class.load(f"{model_folder}/models/{name}").transform(trips)
        trips = predicted.withColumn(
            columns[name], F.when(F.col("scored"), F.col(PREDICTION))
        )
    saved = output.save(
        "predictions", trips.select(*LINE_KEY, "scored", FARE, *columns.values())
    )
    output.save_counts(
        RowCounts(*saved.agg(F.count("*"), F.count_if("scored")).first()), "fare"
    )
    fares = {name: F.col(column) for name, column in columns.items()}
    output.save("summary", compare_predictions(saved.filter("scored"), FARE, fares))
    return output


def score_durations(
    uploads: Uploads,
    folder: str,
    model_folder: str,
    pattern: str = NEXT_MONTH_FILES,
    options: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Predict trip minutes for files matching ``pattern`` using a duration flow's zones and model.

    Writes ``predictions`` to ``folder`` with one row per input trip. Zones, minutes and prediction
    are populated only for trips that passed cleaning (``scored``). Also writes ``refused_files``
    and a ``summary`` of error metrics per pickup date.
    """
    output = JobOutput(get_session(uploads), folder)
    zones = Zones.from_table(output.spark.read.parquet(f"{model_folder}/zones"))
    model = PipelineModel.load(f"{model_folder}/models/ridge")
    raw = cast_to_trip_schema(
        open_trip_files(uploads, pattern, options, output).trips(*LINE_KEY)
    )
    trips = zones.transform(with_pickup_date(DURATION_CLEANING.judge(raw, "scored")))

    base_cols = (*LINE_KEY, "pickup_date", "scored")
    predicted = model.transform(
        build_duration_frame(trips, *base_cols)
    ).withColumnRenamed("label", MINUTES)
    result_cols = (
        F.when(F.col("scored"), F.col(name)).alias(name)
        for name in (*ZONE_PAIR, MINUTES, PREDICTION)
    )
    saved = output.save("predictions", predicted.select(*base_cols, *result_cols))
    extra_aggs = [
        F.count_if("scored").alias("clean_rows"),
        F.avg(MINUTES).alias("mean_minutes"),
        F.avg(PREDICTION).alias("mean_prediction"),
    ]
    daily_metrics = regression_metrics(
        saved, MINUTES, ["pickup_date"], also=extra_aggs
    ).select(
        "pickup_date",
        F.col("trips").alias("raw_rows"),
        "clean_rows",
        zones.all_centres().alias("centres"),
        *("mean_minutes", "mean_prediction", "rmse", "mae"),
    )
    output.save("summary", daily_metrics)
    return output
