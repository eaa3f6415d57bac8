"""Duration pipeline: train and evaluate a ridge model of trip minutes from raw CSV files."""

from pyspark.sql import functions as F

from meterline.execution import run_concurrently
from meterline.functions.clock import format_time
from meterline.jobs.output import JobOutput, ingest
from meterline.models.kmeans import ZONE_COUNT, fit_zones
from meterline.models.linear import RIDGE_PENALTY
from meterline.models.pipeline import fit_ridge_pipeline
from meterline.operators.cleaning import DURATION_CLEANING
from meterline.operators.evaluation import PREDICTION, regression_metrics
from meterline.operators.features import build_duration_frame
from meterline.operators.sampling import (
    SPLIT,
    holdout_rows,
    training_rows,
    weighted_split,
    with_sample_hash,
)
from meterline.schema import DURATION_FEATURES, PICKUP_TIME
from meterline.sources.trip_files import (
    LINE_KEY,
    MONTH_FILES,
    CsvOptions,
    Uploads,
    get_session,
)


def run_duration_job(
    uploads: Uploads,
    folder: str,
    pattern: str = MONTH_FILES,
    options: CsvOptions = CsvOptions(),
    zone_count: int = ZONE_COUNT,
    train_share: float = 0.2,
    penalty: float = RIDGE_PENALTY,
) -> JobOutput:
    """Clean the files matching ``pattern``, fit zones, and train and evaluate the duration model.

    Writes ``zones``, ``models``, test set ``predictions`` and a one-row ``summary`` to ``folder``,
    along with the tables from ``ingest``. Records have no ID, so the train/test split hashes the
    pickup time, which keeps duplicates in the same split.
    """
    spark = get_session(uploads)
    output = JobOutput(spark, folder)
    clean_df, counts = ingest(uploads, pattern, options, DURATION_CLEANING, output)

    clustering = fit_zones(clean_df, zone_count)
    split_df = weighted_split(
        with_sample_hash(clean_df, format_time(F.col(PICKUP_TIME))), train_share
    )
    features_df = build_duration_frame(
        clustering.zones.transform(split_df), *LINE_KEY, SPLIT
    )
    model = fit_ridge_pipeline(
        training_rows(features_df), "label", DURATION_FEATURES, penalty
    )

    predictions_df = model.transform(holdout_rows(features_df)).select(
        *LINE_KEY, "label", PREDICTION
    )
    write_steps = {
        "model": lambda: output.save_model("ridge", model),
        "zones": lambda: output.save("zones", clustering.to_table(spark)),
        "predictions": lambda: output.save("predictions", predictions_df),
    }
    run_concurrently(spark, write_steps)
    summary_df = regression_metrics(output["predictions"], "label").select(
        *(
            F.lit(count).cast("long").alias(name)
            for name, count in counts._asdict().items()
        ),
        (counts.clean_rows - F.col("trips")).alias("train_rows"),
        F.col("trips").alias("test_rows"),
        clustering.zones.all_centres().alias("centres"),
        *("mse", "rmse", "mae", "r2"),
    )
    output.save("summary", summary_df)
    return output
