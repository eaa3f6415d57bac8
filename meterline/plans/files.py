"""Queries that read and audit the uploaded CSV files and run end-to-end jobs on them."""

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.duration import run_duration_job
from meterline.jobs.exploration import explore_durations, explore_fares
from meterline.jobs.fare import run_fare_job
from meterline.jobs.inspection import month_drift, query_files
from meterline.jobs.quality import validate_files
from meterline.jobs.scoring import score_durations, score_fares
from meterline.operators.file_audit import infer_schemas
from meterline.plans.inputs import load_file_lines
from meterline.session import new_scratch_path
from meterline.sources.trip_files import LINE_KEY, MONTH_FILES, CsvOptions, TripFiles

# Per day and vendor: total and distinct trips, revenue, and trips whose charges don't reconcile.
DAILY_REVENUE = """
SELECT
    date(tpep_pickup_datetime) AS pickup_date,
    vendorid,
    sum(copies) AS trips,
    count(*) AS distinct_trips,
    sum(copies * total_amount) AS total_sum,
    sum(if(abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
        + improvement_surcharge)) > 0.005D, copies, 0)) AS unbalanced_trips
FROM (SELECT *, count(*) AS copies FROM yellow_taxi GROUP BY ALL)
GROUP BY ALL
"""


def read_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month's files with valid headers into one typed DataFrame.

    Malformed lines and duplicates are kept.
    """
    files = TripFiles.open(load_file_lines(spark, data_dir), MONTH_FILES)
    files.report_refused()
    return files.trips()


def read_mixed_layout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month's trips by file and line, allowing missing headers and reordered columns."""
    files = TripFiles.open(
        load_file_lines(spark, data_dir), MONTH_FILES, CsvOptions(header="per_file")
    )
    files.report_refused()
    return files.trips(*LINE_KEY, "layout")


def file_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run example user SQL on the month's raw files to reconcile revenue per day and vendor."""
    return query_files(load_file_lines(spark, data_dir), DAILY_REVENUE)


def month_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare, duration and feature drift between the training month and each other month."""
    return month_drift(load_file_lines(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types to detect drift from the trip schema."""
    return infer_schemas(load_file_lines(spark, data_dir))


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its valid and malformed lines."""
    output_dir = new_scratch_path(spark, "validation")
    return validate_files(load_file_lines(spark, data_dir), output_dir)["summary"]


def duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duration job for the month and return row counts, zone centres and test metrics."""
    output_dir = new_scratch_path(spark, "duration-job")
    return run_duration_job(load_file_lines(spark, data_dir), output_dir)["summary"]


def fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job on the month's main files and return test metrics for its four models."""
    output_dir = new_scratch_path(spark, "fare-job")
    return run_fare_job(load_file_lines(spark, data_dir), output_dir)["summary"]


def fare_job_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job and return training and test metrics to show which models overfit."""
    output_dir = new_scratch_path(spark, "fare-job")
    return run_fare_job(load_file_lines(spark, data_dir), output_dir)["scorecard"]


def fare_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job, then predict the next month's fares with its four saved models."""
    lines = load_file_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "fare-scoring")
    run_fare_job(lines, f"{output_dir}/trained")
    return score_fares(lines, f"{output_dir}/scored", f"{output_dir}/trained")[
        "predictions"
    ]


def duration_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duration job, then evaluate its saved zones and model on the next month, by day."""
    lines = load_file_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "duration-scoring")
    run_duration_job(lines, f"{output_dir}/trained")
    return score_durations(lines, f"{output_dir}/scored", f"{output_dir}/trained")[
        "summary"
    ]


def fitted_zone_pickup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's cleaned pickups by grid cell and zone, with zones fitted on dropoffs."""
    output_dir = new_scratch_path(spark, "duration-charts")
    return explore_durations(load_file_lines(spark, data_dir), output_dir)["pickup_map"]


def duration_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the duration charts from the month's files."""
    output_dir = new_scratch_path(spark, "duration-charts")
    return explore_durations(load_file_lines(spark, data_dir), output_dir)["summary"]


def fare_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the fare charts from the month's main files."""
    output_dir = new_scratch_path(spark, "fare-charts")
    return explore_fares(load_file_lines(spark, data_dir), output_dir)["summary"]
