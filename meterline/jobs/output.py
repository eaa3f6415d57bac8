"""Job output management and shared CSV ingestion steps."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.execution import run_concurrently, create_local_df
from meterline.models.baseline import Regressor
from meterline.operators.cleaning import Cleaning, RowCounts
from meterline.sources.stored import find_paths, save_table
from meterline.sources.tables import register_trips
from meterline.sources.trip_files import (
    LINE_KEY,
    CsvOptions,
    TripFiles,
    Uploads,
    cast_to_trip_schema,
)


class JobOutput(dict[str, DataFrame]):
    """A job's output tables, keyed by name, and its fitted ``models``."""

    def __init__(self, spark: SparkSession, folder: str):
        if find_paths(spark, f"{folder}/*"):
            raise FileExistsError(
                f"{folder} is not empty; every run needs a folder of its own."
            )
        super().__init__()
        self.spark = spark
        self.folder = folder
        self.models: dict[str, Regressor] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` and return the saved table."""
        self[name] = save_table(df, self.path(name), *partition_by)
        return self[name]

    def save_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent tables concurrently."""

        def build_and_save(name: str) -> DataFrame:
            return self.save(name, builders[name]())

        run_concurrently(
            self.spark, {name: partial(build_and_save, name) for name in builders}
        )

    def save_counts(self, counts: RowCounts, pipeline_name: str) -> None:
        """Report row counts before and after cleaning, and write them to ``row_counts``."""
        counts.report(pipeline_name)
        schema = "raw_rows bigint, clean_rows bigint"
        self.save("row_counts", create_local_df(self.spark, [counts], schema))

    def save_model(self, name: str, model: Regressor) -> None:
        """Write a model to ``models/<name>``."""
        model.save(self.path(f"models/{name}"))
        self.models[name] = model


def open_trip_files(
    uploads: Uploads, pattern: str, options: CsvOptions, output: JobOutput
) -> TripFiles:
    """Open the files matching ``pattern`` and record all rejected files in ``refused_files``."""
    files = TripFiles.open(uploads, pattern, options)
    output.save("refused_files", files.refused())
    files.report_refused(listed_in=output.path("refused_files"))
    return files


def ingest(
    uploads: Uploads,
    pattern: str,
    options: CsvOptions,
    cleaning: Cleaning,
    output: JobOutput,
) -> tuple[DataFrame, RowCounts]:
    """Parse and clean the files matching ``pattern`` once per job.

    Registers the raw trips as the ``yellow_taxi`` view and writes ``clean_trips``, ``row_counts``
    and ``refused_files``. Downstream steps read ``clean_trips`` instead of reparsing the CSV files.
    """
    raw_df = open_trip_files(uploads, pattern, options, output).trips(*LINE_KEY)
    register_trips(raw_df.drop(*LINE_KEY))

    observation = Observation()
    observed_df = cast_to_trip_schema(raw_df).observe(
        observation, F.count("*").alias("rows")
    )
    clean_count = output.save("clean_trips", cleaning.clean(observed_df)).count()
    # If the result is empty, Spark may have optimized the observation out of the plan.
    counts = RowCounts(
        observation.get["rows"] if clean_count else raw_df.count(), clean_count
    )
    output.save_counts(counts, cleaning.name)
    return output["clean_trips"], counts
